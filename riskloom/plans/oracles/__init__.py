"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file per query.

The SQL runs over the registry tables registered as views under their own names and serves
as an independent check of the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_oracles() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
