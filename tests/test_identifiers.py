"""Record linkage against a brute-force union-find, and the stated error of estimates."""

from __future__ import annotations

import os

import duckdb

from vaultline.plans import identifiers as idp
from vaultline.plans.sqltext import norm_int, norm_str, strip


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for rid, nid, lic, nid_raw, lic_raw in rows:
        find(rid)
        if nid is not None and not set(nid) <= {"0"} and nid_raw.strip().upper() not in ("NA", "N/A", "NULL"):
            by_value.setdefault(("n", nid), []).append(rid)
        if lic is not None and lic_raw.strip().upper() not in ("NA", "N/A", "NULL"):
            by_value.setdefault(("l", lic), []).append(rid)
    for ids in by_value.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for rid in parent:
        members.setdefault(find(rid), []).append(rid)
    return {rid: (min(m), len(m)) for m in members.values() for rid in m}


def test_clusters_equal_union_find(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        rows = con.execute(
            f"SELECT record_id, {norm_int('national_id')}, {norm_str('licence')}, "
            f"coalesce({strip('national_id')}, ''), coalesce({strip('licence')}, '') "
            f"FROM read_parquet('{folder}/person_records.parquet')").fetchall()
        want = _union_find_clusters(rows)
        got = {r.record_id: (r.cluster_id, r.cluster_size) for r in idp.link_records_by_identifiers(spark, folder).collect()}
        assert got == want


def test_distinct_estimates_within_five_percent(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, scale)
        con = duckdb.connect()
        exact = dict(((s, c), d) for s, c, d in con.execute(
            f"WITH n AS (SELECT source_system, {norm_int('national_id')} AS a, {norm_str('licence')} AS b "
            f"FROM read_parquet('{folder}/person_records.parquet')) "
            "SELECT source_system, 'national_id', count(DISTINCT a) FROM n WHERE a IS NOT NULL GROUP BY 1 "
            "UNION ALL SELECT source_system, 'licence', count(DISTINCT b) FROM n WHERE b IS NOT NULL GROUP BY 1"
        ).fetchall())
        got = idp.approx_distinct_identifiers(spark, folder).collect()
        assert {(r.source_system, r.column_name) for r in got} == set(exact)
        for r in got:
            d = exact[(r.source_system, r.column_name)]
            assert abs(r.distinct_estimate - d) / d <= 0.05
