"""Values embedded in URL-style ``k=v&k=v`` parameter strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seglab.codes import PRODUCT_PARAM_PREFIX


def leading_param_value(params: Column | str, prefix: str = PRODUCT_PARAM_PREFIX) -> Column:
    """The value of the parameter the string *starts* with, up to the first ``&``.

    Null when the string is null, starts with anything else (even if the key
    appears later) or the value is empty. Case-sensitive; nothing is decoded
    or trimmed.
    """
    p = F.col(params) if isinstance(params, str) else params
    value = F.substring_index(F.substr(p, F.lit(len(prefix) + 1)), "&", 1)
    return F.when(p.startswith(prefix), F.nullif(value, F.lit("")))
