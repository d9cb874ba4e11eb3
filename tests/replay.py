"""Brute-force replays used as test oracles: plain Python over rows fetched from
DuckDB, applying scheduled loads one day at a time."""

from __future__ import annotations

import datetime as dt

from retail_marts.plans.core import CORE_SQL
from retail_marts.plans.sqlref import with_ctes

from support import duckdb_rows

#: Fact lines with the UTC date of their row's sync (the run that first sees them).
LINES_WITH_RUN_SQL = with_ctes(CORE_SQL[:-2] + [
    ("lines_run", """
SELECT md5(coalesce(order_number, '_surrogate_key_null_') || '-' ||
           coalesce(product_id, '_surrogate_key_null_')) AS sales_order_line_id,
       sales_order_id, order_number, customer_id, product_id, product_name, order_datetime,
       unit_price, quantity, line_revenue, CAST(_fivetran_synced AS DATE) AS run_date
FROM (SELECT *, item.id AS product_id, item.name AS product_name,
             CAST(item.price AS DOUBLE) AS unit_price, CAST(item.qty AS BIGINT) AS quantity,
             CAST(item.price AS DOUBLE) * CAST(item.qty AS DOUBLE) AS line_revenue
      FROM (SELECT *, unnest(ordered_products) AS item FROM stg_sales_orders))""")],
    "SELECT * FROM lines_run")


def replay_incremental(location: str, full_until: str | None = None) -> list[tuple]:
    """Final fact after running every daily load in order, one at a time.

    With ``full_until`` (a run date as text), every row synced up to that day is
    first loaded in full, without the time filter, and daily loads follow."""
    names, rows = duckdb_rows(LINES_WITH_RUN_SQL, location)
    t_i, r_i = names.index("order_datetime"), names.index("run_date")
    by_run: dict[str, list[tuple]] = {}
    for r in rows:
        by_run.setdefault(r[r_i], []).append(r[:r_i])
    table: dict[str, list[tuple]] = {}
    mark = None
    floor = "1900-01-01 00:00:00.000000"

    def key_t(t):  # text times compare correctly when zero-padded to equal width
        return t.rjust(30, "0") if t else None

    runs = sorted(by_run)
    if full_until is not None:
        head = [r for run in runs if str(run) <= full_until for r in by_run[run]]
        by_run = {k: v for k, v in by_run.items() if str(k) > full_until}
        by_run["full"] = head
        runs = ["full"] + sorted(k for k in by_run if k != "full")
    for i, run in enumerate(runs):
        if run == "full":
            incoming = by_run[run]
            for r in incoming:
                table.setdefault(r[0], []).append(r)
            times = [r[t_i] for r in incoming if r[t_i] is not None]
            mark = max(times, key=key_t) if times else None
            continue
        if i == 0:
            incoming = by_run[run]
        else:
            m = key_t(mark or floor)
            incoming = [r for r in by_run[run] if r[t_i] is not None and key_t(r[t_i]) > m]
        fresh: dict[str, list[tuple]] = {}
        for r in incoming:
            fresh.setdefault(r[0], []).append(r)
        table.update(fresh)
        times = [r[t_i] for rows_ in table.values() for r in rows_ if r[t_i] is not None]
        mark = max(times, key=key_t) if times else None
    return [r for rows_ in table.values() for r in rows_]


def sync_dates(location: str) -> list[dt.date]:
    _, rows = duckdb_rows("SELECT DISTINCT CAST(_fivetran_synced AS DATE) FROM sales_orders "
                          "ORDER BY 1", location)
    return [r[0] for r in rows]


TRACKED = ("loyalty_segment", "street", "number", "unit", "city", "district", "region",
           "state", "postcode")


def replay_snapshot(location: str) -> list[tuple]:
    """SCD2 history after one run per copy of the customers table, in plain Python.

    Rows: the copy's columns except extract_at, then scd_id, scd_valid_from,
    scd_valid_to (times as text)."""
    import hashlib

    names, rows = duckdb_rows("SELECT * FROM customer_extracts", location)
    at = names.index("extract_at")
    cols = [n for n in names if n != "extract_at"]
    idx = {n: cols.index(n) for n in cols}
    copies: dict[str, list[tuple]] = {}
    for r in rows:
        copies.setdefault(r[at], []).append(tuple(v for i, v in enumerate(r) if i != at))
    closed: list[tuple] = []
    open_: dict[int, tuple] = {}

    def version(row, t):
        stamp = t[:19]
        sid = hashlib.md5(f"{row[idx['id']]}-{stamp}".encode()).hexdigest()
        return row + (sid, t, None)

    for t in sorted(copies):
        live = {r[idx["id"]]: r for r in copies[t] if r[idx["_fivetran_deleted"]] is not True}
        for k in list(open_):
            if k not in live:
                closed.append(open_.pop(k)[:-1] + (t,))
        for k, r in live.items():
            cur = open_.get(k)
            if cur is None:
                open_[k] = version(r, t)
            elif any(cur[idx[c]] != r[idx[c]] for c in TRACKED):
                closed.append(cur[:-1] + (t,))
                open_[k] = version(r, t)
    return closed + list(open_.values())
