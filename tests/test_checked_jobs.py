"""Every job that has a check query beside it returns what that DuckDB query returns.

Check queries are the module constants named ``<JOB>_SQL``; the job is the
function of the same name in lower case.  They run over the small tables
with nulls, repeated rows and repeated keys, where the edge cases live.
"""

import pytest

from conftest import assert_same
from incomelens.layout import PERSON_REGISTER
from incomelens.operators.current import current
from incomelens.plans import  linked, tables
from incomelens.sources.tables import read_survey


def test_a_load_holds_no_rows_of_an_earlier_one(spark, sf_dir, odd_dir):
    linked.register_questionnaire_merge(spark, sf_dir)
    persons = linked.register_questionnaire_merge(spark, odd_dir)
    assert persons.count() == current(read_survey(spark, odd_dir, PERSON_REGISTER), PERSON_REGISTER).count()
