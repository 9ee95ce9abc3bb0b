"""Line parsers for delivered files.

Fields are comma-separated, and extra trailing fields are ignored. An id is an optional sign followed
by ASCII digits and must fit in 32 bits. Spark's CSV reader and casts are more permissive (whitespace
around ids, ``NaN``, stray quotes), so each line is validated with a regex before its fields are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two files in a delivery, and the first header field of each.
RATINGS_FILE = "ratings.csv"
MOVIES_FILE = "movies.csv"
DELIVERY_FILES = (RATINGS_FILE, MOVIES_FILE)
HEADER_FIELDS = {RATINGS_FILE: "userId", MOVIES_FILE: "movieId"}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_ID = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_FIELD_END = r"(?:,|\z)"
_RATING_LINE = rf"\A{_ID},{_ID}, *+{_DECIMAL} *+{_FIELD_END}"
_QUOTED_MOVIE_LINE = rf'\A{_ID},"([^"]*+(?:""[^"]*+)*+)"{_FIELD_END}'
_PLAIN_MOVIE_LINE = rf'\A{_ID},(?!"),*+[^,]'


def rating_record(line: Column) -> Column:
    """Parse ``user id,movie id,rating`` into a struct, or null if the line is malformed.

    The rating can be any finite decimal number, optionally surrounded by spaces.
    """
    user_id = _id(_get_field(line, 1))
    movie_id = _id(_get_field(line, 2))
    rating = _get_field(line, 3).try_cast("double")
    in_range = (
        user_id.isNotNull() & movie_id.isNotNull() & (F.abs(rating) < float("inf"))
    )
    record = F.struct(
        user_id.alias("user_id"), movie_id.alias("movie_id"), rating.alias("rating")
    )
    return F.when(line.rlike(_RATING_LINE) & in_range, record)


def movie_record(line: Column, quoted: bool = True) -> Column:
    """Parse ``movie id,title`` into a struct, or null if the line is malformed.

    A double-quoted title may contain commas and escapes quotes by doubling them. ``title_cut`` is the second
    field of a plain comma split; with ``quoted=False``, quotes are literal and ``title`` equals ``title_cut``.
    The title may be empty, but the id must be followed by something other than commas.
    """
    movie_id = _id(_get_field(line, 1))
    title_cut = _get_field(line, 2)
    if quoted:
        well_formed = line.rlike(_PLAIN_MOVIE_LINE) | line.rlike(_QUOTED_MOVIE_LINE)
        unquoted = F.replace(
            F.regexp_extract(line, _QUOTED_MOVIE_LINE, 1), F.lit('""'), F.lit('"')
        )
        title = F.when(title_cut.startswith('"'), unquoted).otherwise(title_cut)
    else:
        well_formed = line.rlike(rf"\A{_ID},++[^,]")
        title = title_cut
    record = F.struct(
        movie_id.alias("movie_id"), title.alias("title"), title_cut.alias("title_cut")
    )
    return F.when(well_formed & movie_id.isNotNull(), record)


def is_header(file_name: Column, line_number: Column, line: Column) -> Column:
    """Check whether a line is the first in a delivered file and starts with the expected header field."""
    matches_header = F.lit(False)
    for name, field in HEADER_FIELDS.items():
        matches_header |= (file_name == name) & (_get_field(line, 1) == field)
    return (line_number == 1) & matches_header


def _get_field(line: Column, position: int) -> Column:
    """Return the field at a 1-based position. Assumes the field exists."""
    return F.substring_index(F.substring_index(line, ",", position), ",", -1)


def _id(field: Column) -> Column:
    return field.try_cast("int").cast("bigint")
