"""Session usage in megabytes under the four definitions the product uses.

``MB(x) = x / 1,048,576``. The definitions disagree on dirty rows, so all
four are kept:

* serving  -- ``r4(MB(max(total, input + output)))`` with null counters as 0
  (0 when all three counters are null); download and upload are ``r4`` too.
* lookup   -- ``r4(MB(input) + MB(output))`` with null counters as 0.
* offline  -- ``MB(input) + MB(output)`` with null counters as 0, unrounded
  (a legacy ``usage_mb`` column wins where the table has one).
* notebook -- ``MB(input) + MB(output)``, null when either counter is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrisk.functions.rounding import bytes_to_ticks4, from_ticks4

MB = 1048576.0

TOTAL = "cc_total_octets_bytes"
INPUT = "cc_input_octets_bytes"
OUTPUT = "cc_output_octets_bytes"


def mb(x: Column) -> Column:
    """Bytes to megabytes (exact division by 2^20)."""
    return x.cast("double") / F.lit(MB)


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("long"))


def any_counter() -> Column:
    return F.col(TOTAL).isNotNull() | F.col(INPUT).isNotNull() | F.col(OUTPUT).isNotNull()


def serving_usage_bytes() -> Column:
    return F.greatest(_z(TOTAL), _z(INPUT) + _z(OUTPUT))


def serving_download() -> Column:
    return from_ticks4(bytes_to_ticks4(_z(INPUT)))


def serving_upload() -> Column:
    return from_ticks4(bytes_to_ticks4(_z(OUTPUT)))


def serving_usage() -> Column:
    """Serving usage of one session; all-null counters give download + upload = 0."""
    return F.when(any_counter(), from_ticks4(bytes_to_ticks4(serving_usage_bytes()))).otherwise(
        serving_download() + serving_upload()
    )


def serving_ticks() -> dict[str, Column]:
    """Serving download, upload and usage of one session as 1e-4 MB units (BIGINT)."""
    return {
        "dl_t": bytes_to_ticks4(_z(INPUT)),
        "ul_t": bytes_to_ticks4(_z(OUTPUT)),
        "us_t": bytes_to_ticks4(serving_usage_bytes()),
    }


def lookup_usage() -> Column:
    """``r4(MB(input) + MB(output))``; the sum of two exact MB values is the exact
    MB of the byte sum unless it exceeds 2^53 bytes."""
    return from_ticks4(bytes_to_ticks4(_z(INPUT) + _z(OUTPUT)))


def offline_usage() -> Column:
    return mb(_z(INPUT)) + mb(_z(OUTPUT))


def notebook_usage() -> Column:
    return mb(F.col(INPUT)) + mb(F.col(OUTPUT))
