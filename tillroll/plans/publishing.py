"""Copies of the published star for readers who may not see everything in it."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.warehouse import STAR_TABLES, Star

# What tells who a user is.
PERSONAL_COLUMNS = ("first_name", "last_name", "date_of_birth", "company", "email_address", "address", "phone_number")
REFERENCES = {"user_uuid": "user_ref", "card_number": "card_ref"}


def keyed_reference(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, in hex; null stays null.

    Equal texts give equal references, and nobody can compute one without the secret. It travels with
    the task's code, so it stands in no query plan, and neither in event logs nor in written tables.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def references(values: pd.Series) -> pd.Series:
        return values.map(lambda text: hmac.digest(key, text.encode(), hashlib.sha256).hex(), na_action="ignore")

    return references(value)


def pseudonymous_star(star: Star, secret: str) -> dict[str, DataFrame]:
    """The star's six tables with references in place of user and card keys, and no personal columns.

    Rows stay as they are, so every lookup by a reference finds the row that the key would.
    """
    if not secret:
        raise ValueError("a secret is needed to make references")

    def copied(name: str) -> DataFrame:
        table = star.table(name)
        hidden = PERSONAL_COLUMNS if name == "dim_users" else ()
        return table.select(*[keyed_reference(F.col(c), secret).alias(REFERENCES[c]) if c in REFERENCES else F.col(c)
                              for c in table.columns if c not in hidden])

    return {name: copied(name) for name in STAR_TABLES}
