"""Text cleaning expressions: codes from labels, mail tokens and domains.

All are native Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comarca.config import WHITE_SPACE


def _char_class(chars: str) -> str:
    """Java regex character-class body matching exactly ``chars``."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in chars)


WHITE_SPACE_CLASS = _char_class(WHITE_SPACE)
TOKEN_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
_EDGE_SPACE_PATTERN = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"


def extract_digits(c: Column) -> Column:
    """All ASCII digits of the text joined in order; '' when there are none.

    Leading zeros are kept, so ``'AREA # 02007'`` gives ``'02007'``.
    """
    return F.regexp_replace(c, "[^0-9]", "")


def white_space_tokens(c: Column) -> Column:
    """Array of the maximal runs of non-white-space characters, in order.

    White space is Python's ``str.split()`` set, Unicode spaces and the
    information separators included. Commas do not split. NULL gives NULL.
    """
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def trim_white_space(c: Column) -> Column:
    """Text with leading and trailing white space (Unicode included) removed."""
    return F.regexp_replace(c, _EDGE_SPACE_PATTERN, "")


def name_key(c: Column) -> Column:
    """A name as it is compared between sources: lower-cased, trimmed, every run
    of white space (Unicode included) as one space. Accents matter. A name
    without other characters gives NULL, which equals nothing."""
    spaced = F.regexp_replace(c, f"[{WHITE_SPACE_CLASS}]+", " ")
    return F.nullif(F.lower(F.trim(spaced)), F.lit(""))


def mail_domain(c: Column) -> Column:
    """Domain label of an address token, by the revised rule.

    Lower-cased run after the first '@' that is followed by a character other
    than '.', up to the next '.' or the end; '@' may be inside the run.
    '' if no '@' qualifies. ``'a@b@c.d'`` gives ``'b@c'``.
    """
    return F.lower(F.regexp_extract(c, "@([^.]+)", 1))


def mail_domain_first_label(c: Column) -> Column:
    """Domain label by the first rule: text after the first '@' up to the
    next '.' or '@', lower-cased; may be ''. ``'a@b@c.d'`` gives ``'b'``."""
    return F.lower(F.regexp_extract(c, "@([^.@]*)", 1))


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return c.rlike(INTEGER_TEXT_PATTERN)


def strict_long(c: Column, what: str) -> Column:
    """Parse integer text to bigint; any other non-NULL text fails the job.

    NULL stays NULL. The failure names the offending value, so a bad sheet
    row is found from the error alone.
    """
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(is_integer_text(c), c.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not integer text: "), c)).cast("bigint"))
    )

