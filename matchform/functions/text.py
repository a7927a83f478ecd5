"""Text column expressions: typed player ids, URL encoding, number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes by default: ASCII white space,
# the information separators U+001C..U+001F, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space is kept."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def id_is_valid(riot_id: Column) -> Column:
    """A typed id is valid when it is not null and holds a '#'."""
    return riot_id.isNotNull() & (F.instr(riot_id, "#") > 0)


def id_game_name(riot_id: Column) -> Column:
    """Text before the first '#', stripped; null for an invalid id."""
    return F.when(id_is_valid(riot_id), strip_white_space(F.substring_index(riot_id, "#", 1)))


def id_tag_line(riot_id: Column) -> Column:
    """Text after the first '#' (it may hold more '#'), stripped; null when invalid."""
    return F.when(
        id_is_valid(riot_id),
        strip_white_space(F.substr(riot_id, F.instr(riot_id, "#") + 1)),
    )


def percent_encode(col: Column) -> Column:
    """Percent-encode UTF-8 text for a URL path segment.

    Keeps A-Z, a-z, 0-9, '-', '.', '_' and '~'; every other byte becomes '%XX'
    with upper-case hex.  Built on ``url_encode`` (form encoding), whose only
    differences are fixed up: space is written '%20' rather than '+', '*' is
    encoded and '~' is kept.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def two_decimals(col: Column) -> Column:
    """A double written with exactly two decimals.

    Rounds the exact binary value half to even, keeps a '-' on negatives that
    round to zero and uses no digit grouping ('0.00' decimal pattern).
    """
    return F.call_function("format_number", col, F.lit("0.00"))
