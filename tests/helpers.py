import datetime as dt

from tallyrisk.sources.schemas import SESSIONS

T0 = dt.datetime(2026, 7, 23, 10, 0, 0)


def sessions_df(spark, rows):
    """Made-up session rows for tests, from dicts; missing fields are null."""
    names = [f.name for f in SESSIONS.fields]
    data = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("record_id", i + 1)
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, SESSIONS)


def mb_pair(sub, pairs, start_id=1):
    """Sessions of one subscriber from (input, output) pairs in millions of bytes."""
    out = []
    for j, (i, o) in enumerate(pairs):
        out.append({"subscriber_id": sub, "record_opening_time": T0, "cc_input_octets_bytes": int(i * 1e6),
                    "cc_output_octets_bytes": int(o * 1e6), "cc_total_octets_bytes": int((i + o) * 1e6)})
    return out
