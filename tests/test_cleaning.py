import pytest
from pyspark.sql import functions as F

from lauter.functions import cleaning
from lauter.functions.cleaning import apply_rules, clean
from lauter.schema import SILVER_COLUMNS
from tests.support import collect_multiset, create_dataframe

# Synthetic dirty records, each paired with the expected non-null fields after cleaning.
CASES = [
    ({}, {}),
    ({"brewery_type": " MICRO"}, {"brewery_type": " micro"}),
    ({"brewery_type": "İ ΟΔΟΣ"}, {"brewery_type": "i̇ οδος"}),
    ({"phone": "+1 (555) 010-0199 x7"}, {"phone": "155501001997"}),
    ({"phone": "n/a"}, {"phone": ""}),
    ({"phone": "٣-²"}, {"phone": "٣²"}),
    ({"state": "TEXAS", "state_province": "Ohio"}, {"state": "texas"}),
    ({"state_province": "Texas"}, {"state": "Texas"}),
    ({"state": "", "state_province": "Texas"}, {}),
    ({"state": "Baden-Württemberg 2"}, {"state": "baden-württemberg"}),
    ({"street": "1 New St.", "address_1": "2 Old Rd."}, {"address_1": "1 New St"}),
    ({"address_1": "2 Old Rd."}, {"address_1": "2 Old Rd"}),
    ({"street": "", "address_1": "2 Old Rd."}, {"address_1": ""}),
    ({"country": " Guinea-Bissau "}, {"country": "guineabissau"}),
    ({"country": "United  States"}, {"country": "united  states"}),
    ({"country": "123"}, {}),
    ({"city": "St. O'Fallon"}, {"city": "St OFallon"}),
    ({"city": "‘Ewa’"}, {"city": "‘Ewa"}),
    ({"city": "Montréal"}, {"city": "Montreal"}),
    ({"city": "  Bend "}, {"city": " Bend"}),
    ({"city": "4"}, {"city": ""}),
    (
        {"address_2": "12 1/2 O'Neil & Co., #4-B"},
        {"address_2": "12 12 O'Neil & Co, 4-B"},
    ),
    ({"address_2": " Unit #  5 "}, {"address_2": "Unit 5"}),
    ({"address_3": "Unit\t5"}, {"address_3": "Unit5"}),
    (
        {"name": " A.B. #1 ", "postal_code": "01-5"},
        {"name": " A.B. #1 ", "postal_code": "01-5"},
    ),
]


@pytest.mark.parametrize(("raw", "expected"), CASES)
def test_clean_normalizes_record(spark, raw, expected):
    row = clean(create_dataframe(spark, "raw_listings", [raw])).first().asDict()
    assert tuple(row) == SILVER_COLUMNS
    assert {name: value for name, value in row.items() if value is not None} == expected


def test_clean_preserves_extra_columns(spark):
    raw_df = create_dataframe(spark, "raw_listings", [{"id": "a"}]).withColumn(
        "origin", F.lit("x")
    )
    assert clean(raw_df).columns == [*SILVER_COLUMNS, "origin"]


def test_reordered_rules_lowercase_fallback_state(spark):
    raw_df = create_dataframe(spark, "raw_listings", [{"state_province": "Texas"}])
    rules = [cleaning.UNIFY_STATE, cleaning.LOWERCASE_KEYS]
    assert apply_rules(raw_df, rules).first().state == "texas"


def test_rules_apply_to_arbitrary_schema(spark):
    df = create_dataframe(
        spark, "code string, spare string", [("a-1", "z"), (None, "b_2")]
    )
    rules = [
        cleaning.make_coalesce_rule("code", "code", "spare"),
        cleaning.make_keep_chars_rule(r"\p{L}\p{N}", "code"),
        cleaning.make_transform_rule(F.upper, "code"),
        cleaning.make_drop_rule("spare"),
    ]
    assert collect_multiset(apply_rules(df, rules)) == {("A1",): 1, ("B2",): 1}
