"""Survey file layouts: which columns hold country, year, record id and links.

Layouts are configuration, not code: a survey with other column names gets
another ``SurveyFile`` and every operator keeps working.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SurveyFile:
    """One delivered survey file and its key columns."""

    table: str
    country: str
    year: str
    id: str
    delivered: str = "loaded_at"

    @property
    def key(self) -> list[str]:
        """The record key: country, year and id (ids restart per country and year)."""
        return [self.country, self.year, self.id]


PERSON_QUEST = SurveyFile("pers_quest", "pb020", "pb010", "pb030")
PERSON_REGISTER = SurveyFile("pers_register", "rb020", "rb010", "rb030")
HOUSEHOLD_QUEST = SurveyFile("hh_quest", "hb020", "hb010", "hb030")
HOUSEHOLD_REGISTER = SurveyFile("hh_register", "db020", "db010", "db030")

SURVEY_FILES = (PERSON_QUEST, PERSON_REGISTER, HOUSEHOLD_QUEST, HOUSEHOLD_REGISTER)

# Household id column of the person questionnaire.
PERSON_HOUSEHOLD = "px030"
# Father and mother person ids in the register.
FATHER_ID = "rb220"
MOTHER_ID = "rb230"
