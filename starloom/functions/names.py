"""Name normalization for matching customers.

Spark has no Unicode normalization or full case folding, so this is an
Arrow-batched pandas UDF: a column of names in, a column of normalized names
out, with no per-row serialization.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this small module with the UDF itself, so executors need not have the
# package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_name_text(name: str | None) -> str | None:
    """NFKC, full case folding, trimmed, runs of white space collapsed to one space."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name_text, na_action="ignore")
