"""Column expressions shared by the operators. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release date is accepted only in this strict shape; anything else becomes NULL.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Market language names by two-letter original language; anything else is the fallback.
LANGUAGE_NAMES = [
    ("hi", "Hindi"),
    ("ml", "Malayalam"),
    ("ta", "Tamil"),
    ("te", "Telugu"),
    ("kn", "Kannada"),
    ("en", "English"),
]
OTHER_LANGUAGE = "Other International"

# Budget bands: upper bounds (inclusive) in dollars. Below the first bound is the low band
# (zero included); above the last is the top band.
LOW_BUDGET_BELOW = 10_000_000
MID_BUDGET_UP_TO = 50_000_000
HIGH_BUDGET_UP_TO = 150_000_000

# Labels of the four bands in the saved tier report, low to top.
LONG_TIER_LABELS = (
    "Low Budget (<$10M)",
    "Mid Budget ($10M-$50M)",
    "High Budget ($50M-$150M)",
    "Mega Blockbuster (>$150M)",
)
# Labels of the four bands in the spreadsheet export, low to top.
SHORT_TIER_LABELS = (
    "Low (<$10M)",
    "Mid ($10M-$50M)",
    "High ($50M-$150M)",
    "Blockbuster (>$150M)",
)

# Placeholders: an empty name list at ingest, and a missing list in silver.
EMPTY_LIST = "None"
UNKNOWN = "Unknown"

# Separator the loader uses to join name lists.
LIST_SEPARATOR = ", "

# White space of any kind: ASCII controls, the space, and Unicode spaces (no-break ones too).
SPACE_CLASS = (r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}\x{FEFF}]")
# Leading or trailing white space, for trimming list parts.
EDGE_SPACE = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"


def strict_date(raw: Column) -> Column:
    """Parse ``yyyy-M-d`` text into a date; other shapes and impossible days give NULL."""
    return F.when(raw.rlike(STRICT_DATE_PATTERN), raw.try_cast("date"))


def language_name(code: Column) -> Column:
    expr = None
    for key, name in LANGUAGE_NAMES:
        expr = F.when(code == key, name) if expr is None else expr.when(code == key, name)
    return expr.otherwise(OTHER_LANGUAGE)


def budget_band(budget: Column, labels=LONG_TIER_LABELS) -> Column:
    """First matching band; a NULL budget falls into the top band, as an ELSE would."""
    low, mid, high, top = labels
    return (F.when(budget < LOW_BUDGET_BELOW, low)
            .when(budget <= MID_BUDGET_UP_TO, mid)
            .when(budget <= HIGH_BUDGET_UP_TO, high)
            .otherwise(top))


def round2(value: Column) -> Column:
    """Round to 2 decimals, halves away from zero on the shortest decimal form."""
    return F.round(value, 2)


def trim_all(text: Column) -> Column:
    """Strip white space of any kind from both ends."""
    return F.regexp_replace(text, EDGE_SPACE, "")


def split_trimmed(text: Column) -> Column:
    """Parts of a list string split on ',' with white space trimmed from each part."""
    return F.transform(F.split(text, ","), trim_all)


def split_exact(text: Column) -> Column:
    """Parts of a list string split on the loader's exact ', ' separator, untrimmed."""
    return F.split(text, LIST_SEPARATOR, -1)


def varies(column: str, other: str) -> Column:
    """Whether a column has two different values over the pairs where both are non-NULL.

    Merged partial sums of squares of a constant can differ from zero, so they can't tell.
    """
    paired = F.when(F.col(other).isNotNull(), F.col(column))
    return F.min(paired) < F.max(paired)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over pairs where both are non-NULL; NULL for fewer than two
    pairs or zero variance on either side (never a division error)."""
    return F.when(varies(x, y) & varies(y, x), F.try_divide(
        F.expr(f"regr_sxy({y}, {x})"),
        F.sqrt(F.expr(f"regr_sxx({y}, {x})") * F.expr(f"regr_syy({y}, {x})")),
    ))


def parse_utc(text: Column) -> Column:
    """Read a zoneless ``yyyy-MM-dd HH:mm:ss[.f]`` string as a UTC timestamp, else NULL."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]")),
    )


# The same rules as SQL text, for reference statements run outside Spark.

def language_name_sql(code: str) -> str:
    whens = " ".join(f"WHEN '{key}' THEN '{name}'" for key, name in LANGUAGE_NAMES)
    return f"CASE {code} {whens} ELSE '{OTHER_LANGUAGE}' END"


def budget_band_sql(budget: str, labels=LONG_TIER_LABELS) -> str:
    low, mid, high, top = (f"'{label}'" if isinstance(label, str) else str(label)
                           for label in labels)
    return (f"CASE WHEN {budget} < {LOW_BUDGET_BELOW} THEN {low} "
            f"WHEN {budget} <= {MID_BUDGET_UP_TO} THEN {mid} "
            f"WHEN {budget} <= {HIGH_BUDGET_UP_TO} THEN {high} ELSE {top} END")
