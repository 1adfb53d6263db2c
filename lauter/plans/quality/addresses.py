"""Parse free-text address lines into components and standardize them per country.

Parsing uses the raw lines because cleaning removes the slashes, dots and line breaks that delimit
the components.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.cleaning import cleaned
from lauter.functions.text import empty_to_null
from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import weighted_mode
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize

# Canonical words mapped to their abbreviations (lowercase, without dots).
STREET_TYPES = {
    "Avenue": ("ave", "av"),
    "Boulevard": ("blvd",),
    "Court": ("ct",),
    "Drive": ("dr",),
    "Highway": ("hwy",),
    "Lane": ("ln",),
    "Parkway": ("pkwy",),
    "Place": ("pl",),
    "Road": ("rd",),
    "Square": ("sq",),
    "Street": ("st",),
    "Terrace": ("ter",),
}
COMPASS_POINTS = {point: () for point in ("N", "NE", "E", "SE", "S", "SW", "W", "NW")}

# Unit types mapped to a regex that matches their spelling variants.
UNIT_KINDS = {
    "Apartment": r"apartment|apt",
    "Bay": r"bay",
    "Building": r"building|bldg",
    "Dock": r"dock",
    "Floor": r"floor|fl",
    "Gate": r"gate",
    "Hall": r"hall",
    "Lot": r"lot",
    "PO Box": r"p\.? ?o\.? box",
    "Room": r"room|rm",
    "Suite": r"suite|ste",
    "Unit": r"unit|#",
}

# (pattern, replacement) pairs for non-English street words.
STREET_REWRITES = (
    (r"(?iu)(?<=\p{L})str(?:asse|aße|\.)$", "straße"),
    (r"(?iu)^(?:улица |ул\. ?|ул )", "ул. "),
)

# A house number such as 7, 7b, 60-39 or 25 1/2, and its optional prefix, such as "No.".
_NUMBER = r"\d+[A-Za-z]?(?:[-/]\d+[A-Za-z]?)?(?: \d/\d)?"
_NUMBER_PREFIX = r"(?iu:д|дом|no|nr)\.? ?"

# A unit is a unit type followed by a label such as 4, 13-C, 82 1/2 or A&B.
_UNIT_LABEL = (
    r"(?:\d[\p{L}\d/&-]*(?: \d/\d)?|(?<!\p{L})\p{L}(?:[\d&-][\p{L}\d&-]*)?)(?=$|[ ,])"
)
_UNIT = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(UNIT_KINDS.values())})[.# ]*{_UNIT_LABEL}"

# A note starts after a line break, or after a space-padded dash followed by a word.
_NOTE_SEPARATOR = r"[\r\n]+| [-–—] (?=\p{L})"


def standardize_addresses(raw: DataFrame) -> DataFrame:
    """Return each record's id, country, house_number, street, unit, notes and full address.

    The spelling of each street type (St, St. or Street) and the position of the house number follow
    the most common usage in the record's country. Non-address text, such as directions, is kept in
    ``notes``. Missing components are null.
    """
    parts = materialize(split_addresses(raw))
    spellings = _mode_per_group(parts, ["country", "street_type"], "spelling")
    spellings = spellings.withColumn("spelling", F.initcap("spelling"))
    number_positions = _mode_per_group(parts, ["country"], "number_first")
    parts = parts.drop("spelling", "number_first")
    parts = null_safe_join(parts, spellings, ["country", "street_type"], "left")
    parts = null_safe_join(parts, number_positions, ["country"], "left")

    line_parts = F.array("house_number", "street")
    line = F.array_join(
        F.when(F.col("number_first"), line_parts).otherwise(F.reverse(line_parts)), " "
    )
    return (
        parts.withColumn(
            "street", empty_to_null(F.concat_ws(" ", "street", "spelling"))
        )
        .withColumn(
            "address", empty_to_null(F.concat_ws(", ", empty_to_null(line), "unit"))
        )
        .select("id", "country", "house_number", "street", "unit", "notes", "address")
    )


def split_addresses(raw: DataFrame) -> DataFrame:
    """Parse addresses into components, recording the street type spelling and number position."""
    parts = (
        _split_street_and_extra(raw)
        .transform(_extract_house_number)
        .transform(_extract_street_type)
    )
    return parts.withColumns(
        {"unit": _extract_units("extra"), "notes": _extract_notes("extra")}
    ).drop("extra")


def _split_street_and_extra(raw: DataFrame) -> DataFrame:
    """Split the three address lines into ``street`` (with house number) and trailing ``extra``."""
    # Unlike the cleaning rules, skip a street that contains only punctuation.
    lines = (F.col("street"), F.col("address_1"))
    first_line = F.coalesce(
        *(F.when(line.rlike(r"[\p{L}\p{N}]"), line) for line in lines)
    )
    head = F.get("pieces", 0)
    tail = F.get("pieces", 1)
    unit_separator = rf"[ ,]+(?=(?:{_UNIT}[ ,]*)++$)"
    return (
        raw.withColumn(
            "pieces",
            F.split(F.regexp_replace(first_line, r"^\s+", ""), _NOTE_SEPARATOR, 2),
        )
        .withColumn(
            "extra", _normalize_text(F.concat_ws(", ", tail, "address_2", "address_3"))
        )
        .withColumn(
            "pieces",
            F.split(F.concat(F.lit(" "), _normalize_text(head)), unit_separator, 2),
        )
        .select(
            "id", cleaned("country"), F.trim(head), F.concat_ws(", ", tail, "extra")
        )
        .toDF("id", "country", "street", "extra")
    )


def _extract_house_number(parts: DataFrame) -> DataFrame:
    """Move the number from ``street`` to ``house_number`` and set the ``number_first`` flag."""
    leading = rf"^({_NUMBER})(?:$|[ ,]+)"
    trailing = rf"[ ,]+(?:{_NUMBER_PREFIX})?({_NUMBER})$"
    street = F.col("street")
    is_leading = F.col("number_first")
    is_trailing = ~F.col("number_first")
    number_first = F.when(street.rlike(leading), True).when(
        street.rlike(trailing), False
    )
    leading_number, trailing_number = (
        F.regexp_extract(street, pattern, 1) for pattern in (leading, trailing)
    )
    number = F.when(is_leading, leading_number).when(is_trailing, trailing_number)
    street_name = (
        F.when(is_leading, F.regexp_replace(street, leading, ""))
        .when(is_trailing, F.regexp_replace(street, trailing, ""))
        .otherwise(street)
    )
    flagged = parts.withColumn("number_first", number_first)
    return flagged.withColumns({"house_number": F.upper(number), "street": street_name})


def _extract_street_type(parts: DataFrame) -> DataFrame:
    """Move a suffix such as Ave from ``street`` to ``spelling`` and ``street_type``."""
    street = F.col("street")
    has_type = F.col("street_type").isNotNull()
    last_word = F.when(street.contains(" "), F.substring_index(street, " ", -1))
    street_name = F.when(has_type, F.regexp_replace(street, r" \S+$", "")).otherwise(
        street
    )
    return (
        parts.withColumn("street", _standardize_street_words(street))
        .withColumn("street_type", _canonical_word(last_word, STREET_TYPES))
        .withColumns(
            {"spelling": F.when(has_type, F.lower(last_word)), "street": street_name}
        )
    )


def _normalize_text(text: Column) -> Column:
    """Normalize whitespace and dashes, remove double quotes and expand the half symbol to 1/2."""
    normalized = F.replace(
        F.translate(text, '–—‐“”"', "---"), F.lit("½"), F.lit(" 1/2")
    )
    return F.trim(F.regexp_replace(normalized, r"[\s\p{Z}]+", " "))


def _canonical_word(word: Column, abbreviations: Mapping[str, Sequence[str]]) -> Column:
    """Look up the canonical form of a word or abbreviation, returning null if it is unknown."""
    lookup = {
        form: full
        for full, short in abbreviations.items()
        for form in (full.lower(), *short)
    }
    lookup_col = F.map_from_arrays(F.lit(list(lookup)), F.lit(list(lookup.values())))
    return lookup_col[F.replace(F.lower(word), F.lit("."))]


def _standardize_street_words(street: Column) -> Column:
    """Title-case all-upper or all-lower streets and standardize compass points and street words."""
    is_single_case = (street == F.upper(street)) | (street == F.lower(street))
    direction = _canonical_word(
        F.regexp_extract(street, r"^(\S+) \S+ \S", 1), COMPASS_POINTS
    )
    street = F.when(is_single_case, F.initcap(street)).otherwise(street)
    with_direction = F.regexp_replace(street, F.lit(r"^\S+"), direction)
    street = F.coalesce(with_direction, street)
    for pattern, replacement in STREET_REWRITES:
        street = F.regexp_replace(street, pattern, replacement)
    return street


def _extract_units(column: str) -> Column:
    units = empty_to_null(
        F.array_join(F.regexp_extract_all(F.upper(column), F.lit(_UNIT), 0), ", ")
    )
    for kind, pattern in UNIT_KINDS.items():
        units = F.regexp_replace(
            units, rf"(?i)(^|, )(?:{pattern})(?!\p{{L}})[.# ]*", f"$1{kind} "
        )
    return units


def _extract_notes(column: str) -> Column:
    without_units = F.regexp_replace(column, rf"{_UNIT},? ?", "")
    return empty_to_null(F.regexp_replace(without_units, r"^[ ,-]+|[ ,-]+$", ""))


def _mode_per_group(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    counts = df.groupBy(*keys, column).count()
    return materialize(counts.groupBy(keys).agg(weighted_mode(column).alias(column)))


def address_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw address into house number, street and unit, standardized per country."""
    return standardize_addresses(read_input(spark, data_dir, "raw_listings"))
