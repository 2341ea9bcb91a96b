"""Every place of an identifier, against a plain lookup over the tables' rows."""

from __future__ import annotations

import os
import re

import pytest

from vaultline.plans import locate
from vaultline.plans.feeds import extract_sensitive_fields, parse_feed_fields
from vaultline.plans.person_tokens import normalize_identifiers
from vaultline.sources.tables import read_table

NATIONAL_ID, LICENCE = ("PX10", "DIGITS9"), ("PX20", "ALNUM20")


def in_clear(field):
    text = (field or "").strip()
    digits = text.replace("-", "").replace(".0", "")
    if re.fullmatch("[0-9]{9}", digits):
        return [(*NATIONAL_ID, digits)]
    return [(*LICENCE, text.ljust(20))] if re.fullmatch("[A-Za-z][0-9]{6,12}", text) else []


def expected(spark, folder):
    def rows(name):
        return read_table(spark, folder, name).collect()

    stands_for = {}
    for v in rows("vault_entries"):
        if v.original_value is not None:
            stands_for.setdefault(v.token.rstrip(" "), set()).add((v.tokengroup, v.tokentemplate, v.original_value))

    def under(policy, token):
        return [x for x in stands_for.get(token, ()) if x[:2] == policy]

    out = set()
    for r in normalize_identifiers(spark, folder).collect():
        out |= {(*p, v, "person_records", str(r.record_id)) for p, v in ((NATIONAL_ID, r.national_id_norm), (LICENCE, r.licence_norm)) if v is not None}
    for r in extract_sensitive_fields(spark, folder).collect():
        if r.normalized is not None:
            out.add((r.tokengroup, r.tokentemplate, r.normalized, "feed_lines", f"{r.file_name}:{r.line_no}"))
    for r in parse_feed_fields(spark, folder).collect():
        out |= {(*x, "feed_lines", f"{r.file_name}:{r.line_no}") for f in r.fields or [] for x in in_clear(f)}
    for r in rows("tokenized_records"):
        found = under(NATIONAL_ID, r.national_id_token) + under(LICENCE, r.licence_token)
        out |= {(*x, "tokenized_records", str(r.row_id)) for x in found}
    for r in rows("delivery_ledger"):
        policy = NATIONAL_ID if r.column_name == "national_id_token" else LICENCE
        out |= {(*x, "delivery_ledger", str(r.run_id)) for x in under(policy, r.token)}
    for r in rows("tokenized_feed_lines"):
        for f in r.line.split("\x01"):
            out |= {(*x, "tokenized_feed_lines", f"{r.file_name}:{r.line_no}") for x in [*stands_for.get(f, ()), *in_clear(f)]}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_equals_plain_lookup(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = [tuple(r) for r in locate.locate_identifiers(spark, folder).collect()]
    assert len({r[3] for r in got}) == 5 and len(got) == len(set(got))
    assert set(got) == expected(spark, folder)


def test_written_index_answers_and_reports(spark, sf0001, scratch):
    out = os.path.join(scratch, "index")
    report = {r.place: r for r in locate.run_locate_identifiers(spark, sf0001, out).collect()}
    assert set(report) == {"tokenized_records", "delivery_ledger", "tokenized_feed_lines"}
    assert 0 < report["tokenized_records"].without_value < report["tokenized_records"].tokens
    one = next(r for r in normalize_identifiers(spark, sf0001).collect() if r.national_id_norm == "900000001" or r.licence_norm)
    value = one.licence_norm or one.national_id_norm
    policy = LICENCE if one.licence_norm else NATIONAL_ID
    places = locate.places_of(spark, out, *policy, value).collect()
    assert ("person_records", str(one.record_id)) in [tuple(p) for p in places]
    with pytest.raises(FileExistsError):
        locate.run_locate_identifiers(spark, sf0001, out)
