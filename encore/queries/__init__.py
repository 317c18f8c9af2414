"""Named results. Each is a function of a session and an input folder that returns a DataFrame.

Queries run the library's jobs with the default settings, except that trees are boosted on the
`QUICK` schedule. A query that stores something takes an optional `output_dir`; without one it
uses a scratch folder that lasts as long as the application.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.queries import (
    ensemble,
    matrices,
    places,
    profiles,
    screening,
    sources,
    upkeep,
)
