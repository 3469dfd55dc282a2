"""Lake object bodies: the splitter, the audit and the load against a brute-force parser."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions.csvtext import split_records
from ledgerline.plans import lake_queries
from tests.conftest import bag

INT = re.compile(r"[+-]?[0-9]+")
TS = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?( UTC)?")


def brute_split(body: str):
    """Character-at-a-time reading of the lake format: [(fields, well_formed)]."""
    out, fields, cur, quoted, in_quotes, after_quote, good = [], [], [], False, False, False, True
    i, n = 0, len(body)
    if n == 0:
        return out
    while i < n:
        c = body[i]
        if in_quotes:
            if c == '"':
                if i + 1 < n and body[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                in_quotes, after_quote = False, True
            else:
                cur.append(c)
            i += 1
            continue
        if c == '"' and not cur and not quoted:
            in_quotes, quoted = True, True
            i += 1
            continue
        if c == "," or c == "\n" or (c == "\r" and i + 1 < n and body[i + 1] == "\n"):
            fields.append("".join(cur) if (quoted or cur) else None)
            cur, quoted, after_quote = [], False, False
            if c == ",":
                i += 1
                continue
            i += 2 if c == "\r" else 1
            out.append((fields, good))
            fields, good = [], True
            if i >= n:
                return out
            continue
        if after_quote:
            good = False
        cur.append(c)
        i += 1
    if in_quotes:
        fields.append("".join(cur))
        out.append((fields, False))
        return out
    fields.append("".join(cur) if (quoted or cur) else None)
    out.append((fields, good))
    return out


TEXT = st.text(alphabet=st.sampled_from(list('ab,"\n\r x\\')), max_size=40)


@settings(max_examples=400, deadline=None)
@given(TEXT)
def test_splitter_agrees_with_brute_force(body):
    assert [(f, g) for f, g in split_records(body)] == brute_split(body)


def typed(fields):
    """Typed staging values of one record, or None when the record is bad."""
    if len(fields) != 13:
        return None
    out = list(fields)
    for i in (9, 11):
        v = fields[i]
        if v in (None, ""):
            out[i] = None
        elif INT.fullmatch(v) and -2 ** 63 <= int(v) < 2 ** 63:
            out[i] = int(v)
        else:
            return None
    v = fields[10]
    if v in (None, ""):
        out[10] = None
    else:
        m = TS.fullmatch(v)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        frac = m.group(2)
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        out[10] = base.replace(microsecond=micros, tzinfo=dt.timezone.utc)
    return out


def brute_audit(folder):
    table = pq.read_table(os.path.join(folder, "lake_files.parquet")).to_pylist()
    audit, records = {}, []
    for row in table:
        recs = brute_split(row["body"])
        first_bad = None
        parsed = []
        for no, (fields, good) in enumerate(recs, start=1):
            t = typed(fields) if good else None
            if t is None and first_bad is None:
                first_bad = no
            parsed.append(t)
        accepted = first_bad is None
        audit[row["file_id"]] = (row["file_name"], accepted, len(recs) if accepted else None, first_bad)
        if accepted:
            records.extend([(row["file_id"], *t) for t in parsed])
    return audit, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_and_load_match_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want_audit, want_records = brute_audit(folder)
    got = {r["file_id"]: (r["file_name"], r["accepted"], r["records"], r["first_bad_record"])
           for r in lake_queries.lake_file_audit(spark, folder).collect()}
    assert got == want_audit
    assert bag(lake_queries.csv_lake_load(spark, folder).collect()) == bag(want_records)


def test_header_line_is_a_bad_first_record(spark):
    # Made-up object bodies: one with a header line, one clean, one unterminated.
    header = ",".join(["token_address", "symbol", "name", "decimals", "total_supply", "from_address",
                       "to_address", "eth_value", "transaction_hash", "log_index", "block_timestamp",
                       "block_number", "block_hash"])
    clean = "0xa,S,N,18,1,0xb,0xc,5,0xh,1,2024-04-15 00:00:12 UTC,7,0xbh\r\n"
    bodies = [(1, "a.csv", dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc), header + "\n" + clean),
              (2, "b.csv", dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc), clean + clean.rstrip("\r\n")),
              (3, "c.csv", dt.datetime(2024, 4, 16, tzinfo=dt.timezone.utc), clean + 'x,"open\n' + clean)]
    from ledgerline.schemas import LAKE_FILES
    from ledgerline.sources.lake import audit_bodies
    df = spark.createDataFrame(bodies, LAKE_FILES)
    got = {r["file_id"]: (r["accepted"], r["records"], r["first_bad_record"])
           for r in audit_bodies(df).collect()}
    assert got == {1: (False, None, 1), 2: (True, 2, None), 3: (False, None, 2)}


AWKWARD_CHARS = st.sampled_from(list('a Z,"\n\r\\\t\'') + ["é", "中", "\U0001F600", " "])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=AWKWARD_CHARS, max_size=12)),
                min_size=40, max_size=80))
def test_export_then_load_round_trips_random_text(spark, texts):
    # Made-up rows: every text column carries a random awkward string.
    import datetime as dt
    from ledgerline.schemas import STAGING
    from ledgerline.session import new_workspace
    from ledgerline.sources.lake import export_csv, load_csv
    base = dt.datetime(2024, 4, 15, tzinfo=dt.timezone.utc)
    rows = []
    for i, text in enumerate(texts):
        at = base + dt.timedelta(seconds=12 * i, microseconds=(i * 7919) % 1_000_000 if i % 3 else 0)
        rows.append((text, text, text, text, text, text, text, text, text, i, at, i * 3, text))
    df = spark.createDataFrame(rows, STAGING)
    lake = new_workspace(spark, "test-roundtrip") + "/lake"
    export_csv(df, lake, "prop")
    assert bag(load_csv(spark, lake, "prop").collect()) == bag(df.collect())
