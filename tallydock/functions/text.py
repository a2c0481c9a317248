"""Text cleaning expressions that match Python's ``str.strip`` and ``str.title``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 Unicode whitespace characters. Spark's trim() removes only U+0020.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_CASED_CHAR_CLASS = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"
_VISIBLE_ASCII_ENDS_PATTERN = r"(?s)\A[!-~].*+(?<=[!-~])"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Blank text becomes an empty string, and nulls are preserved.

    Trimming by a set of characters is slow, so it is skipped for text that starts and ends with visible ASCII.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_VISIBLE_ASCII_ENDS_PATTERN), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters: ``ACRE-END`` gives ``Acre-End`` and ``o'dell`` gives ``O'Dell``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each run.
    """
    spaced_text = F.regexp_replace(text, f"[{_CASED_CHAR_CLASS}]+", " $0")
    return F.regexp_replace(
        F.initcap(spaced_text),
        f" (?=[^ {_CASED_CHAR_CLASS}]*[{_CASED_CHAR_CLASS}])",
        "",
    )


def match_key(text: Column | str) -> Column:
    """Trim and lowercase text for comparison. Blank text becomes null, so it never matches."""
    return F.nullif(F.lower(strip(text)), F.lit(""))
