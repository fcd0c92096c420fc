"""Fixed vocabularies of the income reports: predictor topics and model names.

The values are report text and must stay exactly as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic of each predictor name, as shown in the importance reports.
PREDICTOR_CATEGORIES = {
    "Demografie & Herkunft": ["Age", "Gender", "Marital", "Health", "Country_Birth", "Citizenship"],
    "Bildung": ["Educ"],
    "Arbeitsmarkt": ["Hours", "Experience", "Occupation", "Branch_NACE", "FirmSize", "Managerial",
                     "Empl_Status", "Empl_Type"],
    "Eltern": ["Income_Father", "Income_Mother", "Educ_Father", "Educ_Mother",
               "Occup_Father", "Occup_Mother", "Branch_Father", "Branch_Mother"],
    "Haushalt & Wohnung": ["Urbanisation", "Region", "Dwelling", "Rooms", "KeepWarm", "Rent",
                           "Tax_Wealth", "HH_Size", "HH_Type"],
    "Kinderbetreuung": ["Childcare_Centre", "Childcare_Daycare", "Childcare_Minder",
                        "Childcare_Grandp"],
}
# Topic of every predictor not listed above.
OTHER_CATEGORY = "Sonstiges"

# Short readable names of the model targets (no default: other targets get null).
MODEL_LABELS = {"Y_netto": "Nettolohn", "Y_brutto": "Bruttolohn", "Y_netto_kombi": "Netto-Kombi"}

# Names of the model targets in the comparison table.
COMPARISON_LABELS = {"Y_netto_kombi": "Netto-Kombi", "Y_netto": "Nettolohn (PY010N)",
                     "Y_brutto": "Bruttolohn (PY010G)"}


def category_of(variable: str | Column) -> Column:
    """Topic category of a predictor name; unknown names fall into the catch-all topic."""
    v = F.col(variable) if isinstance(variable, str) else variable
    expr = None
    for cat, names in PREDICTOR_CATEGORIES.items():
        cond = v.isin(names)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def label_from(mapping: dict[str, str], c: str | Column) -> Column:
    """Searched case without default: mapped value, else null."""
    v = F.col(c) if isinstance(c, str) else c
    expr = None
    for k, lab in mapping.items():
        expr = F.when(v == k, F.lit(lab)) if expr is None else expr.when(v == k, F.lit(lab))
    return expr
