"""E-mail addresses in the form in which they are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def canonical_email(email: Column | str) -> Column:
    """The address in lower case without outer white space of any kind; NULL if empty."""
    column = F.col(email) if isinstance(email, str) else email
    return F.nullif(F.lower(F.regexp_replace(column, OUTER_SPACE, "")), F.lit(""))
