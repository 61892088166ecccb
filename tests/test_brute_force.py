"""Jobs without a SQL statement, checked against plain-Python versions on the stored tables."""

import csv
import datetime as dt
import hashlib
import io
import json
import re
import unicodedata
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from waymark import jobs

REQUESTED = ("Saved Places.json", "Favourite places.csv", "Want to go.csv")
HEX = re.compile(r"0x[0-9a-f]+:0x([0-9a-f]+)\Z")


@pytest.fixture(scope="module")
def files(sf001):
    t = pq.read_table(f"{sf001}/takeout_files.parquet", columns=["path", "content"])
    return list(zip(t.column("path").to_pylist(), t.column("content").to_pylist()))


def open_zip(content):
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None


def members_of(content):
    z = open_zip(content)
    if z is None:
        return None
    out = {}
    for want in REQUESTED:
        info = next((i for i in z.infolist() if i.filename.endswith(want)), None)
        text = None
        if info is not None:
            text = z.read(info).decode("utf-8", errors="replace")
            text = text[1:] if text.startswith("\ufeff") else text
        out[want] = (info.filename if info else None, text)
    return out


def snapshot(path):
    m = re.search(r"takeout-(\d{8}T\d{6}Z)", path)
    if not m:
        return None
    try:
        stamp = dt.datetime.strptime(m.group(1), "%Y%m%dT%H%M%SZ").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(stamp.timestamp() * 1000)


def features(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    feats = doc.get("features") if isinstance(doc, dict) else None
    return feats if isinstance(feats, list) else None


def csv_records(text):
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return None
    if not rows or "URL" not in rows[0]:
        return None
    header = rows[0]
    recs = []
    for fields in rows[1:]:
        if fields:
            rec = dict(zip(header, fields))
            recs.append((rec.get("Title", ""), rec.get("URL", "")))
    return recs


def test_fingerprints_and_snapshot_times(spark, sf001, files):
    got = {r.path: r.hash for r in jobs.archive_fingerprint(spark, sf001).collect()}
    assert got == {p: hashlib.sha256(c).hexdigest() for p, c in files}
    times = {r.path: r.created_at for r in jobs.snapshot_time(spark, sf001).collect()}
    assert times == {p: snapshot(p) for p, _ in files}


def test_member_scan_and_listing(spark, sf001, files):
    got = {(r.path, r.member): (r.entry, r.text) for r in jobs.zip_member_scan(spark, sf001).collect()}
    expected = {}
    for p, c in files:
        ms = members_of(c) or {}
        for want in REQUESTED:
            expected[(p, want)] = ms.get(want, (None, None))
    assert got == expected
    listing = {(r.path, r.entry): (r.size, r.serves) for r in jobs.archive_member_listing(spark, sf001).collect()}
    want_listing = {}
    for p, c in files:
        z = open_zip(c)
        if z is None:
            continue
        infos = z.infolist()
        firsts = {w: next((i for i, x in enumerate(infos) if x.filename.endswith(w)), None) for w in REQUESTED}
        for i, info in enumerate(infos):
            serves = next((w for w, f in firsts.items() if f == i), None)
            want_listing[(p, info.filename)] = (info.file_size, serves)
    assert listing == want_listing


def test_validity_counts_and_keys(spark, sf001, files):
    counts = {(r.path, r.member): (r.total, r.valid) for r in jobs.source_validity_counts(spark, sf001).collect()}
    hex_rows = {(r.path, r.member, r.ordinal): r.cid for r in jobs.cid_from_hex(spark, sf001).collect()}
    url_rows = {(r.path, r.ordinal): r.cid for r in jobs.cid_from_url(spark, sf001).collect()}
    want_counts, want_hex, want_url = {}, {}, {}
    for p, c in files:
        ms = members_of(c) or {}
        for want in REQUESTED:
            text = ms.get(want, (None, None))[1]
            total = valid = None
            if text is not None and want.endswith(".json"):
                feats = features(text)
                if feats is not None:
                    total, valid = len(feats), 0
                    for i, f in enumerate(feats):
                        url = ((f or {}).get("properties") or {}).get("google_maps_url")
                        if isinstance(url, str) and "://maps.google.com/?cid=" in url:
                            valid += 1
                            want_url[(p, i)] = (url.split("=") + [""])[1]
            elif text is not None:
                recs = csv_records(text)
                if recs is not None:
                    total, valid = len(recs), 0
                    for i, (_, url) in enumerate(recs):
                        m = HEX.search(url)
                        if m:
                            valid += 1
                            n = int(m.group(1), 16)
                            want_hex[(p, want, i)] = str(n) if n < 2**64 else None
            want_counts[(p, want)] = (total, valid)
    assert counts == want_counts
    assert hex_rows == want_hex
    assert url_rows == want_url


def test_approx_counts_within_five_percent(spark, sf001):
    exact = {(r.month, r.type): r.n_places for r in jobs.list_sizes_by_month(spark, sf001).collect()}
    approx = {(r.month, r.type): r.approx_places for r in jobs.approx_place_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def normal(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).strip()).lower()


def test_name_variants_and_suspect_duplicates(spark, sf001):
    names = defaultdict(set)
    for r in jobs.history(spark, sf001, "name").collect():
        if r.name is not None:
            names[r.cid].add(r.name)
    expected = {}
    for cid, raw in names.items():
        keys = sorted({normal(n) for n in raw} - {""})
        if len(keys) >= 2:
            expected[cid] = (len(raw), keys)
    got = {r.cid: (r.n_names, list(r.names)) for r in jobs.name_variants_per_place(spark, sf001).collect()}
    assert got == expected

    groups = defaultdict(list)
    for r in jobs.promote_places(spark, sf001).collect():
        if r.name is not None and normal(r.name):
            key = (normal(r.name), round_half_up(r.latitude), round_half_up(r.longitude))
            groups[key].append(r.cid)
    want_pairs = {(a, b, k[0]) for k, cids in groups.items() for a in cids for b in cids if a < b}
    got_pairs = {tuple(r) for r in jobs.suspect_duplicate_places(spark, sf001).collect()}
    assert got_pairs == want_pairs


def round_half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def file_failure(path, content, registered_hashes):
    digest = hashlib.sha256(content).hexdigest()
    ms = members_of(content)
    content_reason = None
    if ms is None:
        content_reason = "not_zip"
    elif any(entry is None for entry, _ in ms.values()):
        content_reason = "missing_member"
    else:
        feats = features(ms["Saved Places.json"][1])
        bad_feature = feats is not None and any(
            "://maps.google.com/?cid=" in str(((f or {}).get("properties") or {}).get("google_maps_url") or "")
            and not isinstance(((f or {}).get("geometry") or {}).get("coordinates"), list)
            for f in feats
        )
        if feats is None or bad_feature:
            content_reason = "bad_json"
        elif any(csv_records(ms[m][1]) is None for m in REQUESTED[1:]):
            content_reason = "bad_csv"
    if snapshot(path) is None:
        reason = "no_timestamp"
    elif not path.endswith(".zip") or content_reason == "not_zip":
        reason = "not_zip"
    else:
        reason = content_reason
    registered = digest in registered_hashes
    return reason, content_reason is None and (reason is None or registered), registered


def test_quarantine_and_union_sources(spark, sf001, files):
    registered = set(pq.read_table(f"{sf001}/archive_registry.parquet", columns=["hash"]).column("hash").to_pylist())
    want_quarantine, want_rows = {}, set()
    for p, c in files:
        reason, loadable, is_registered = file_failure(p, c, registered)
        if reason is not None and not is_registered:
            want_quarantine[p] = reason
        if not loadable:
            continue
        ms = members_of(c)
        for i, f in enumerate(features(ms["Saved Places.json"][1])):
            url = ((f or {}).get("properties") or {}).get("google_maps_url")
            if isinstance(url, str) and "://maps.google.com/?cid=" in url:
                coords = f["geometry"]["coordinates"]
                name = ((f.get("properties") or {}).get("location") or {}).get("name")
                lat = float(coords[1]) if len(coords) > 1 else None
                lon = float(coords[0]) if len(coords) > 0 else None
                want_rows.add((p, "Saved Places.json", 0, i, (url.split("=") + [""])[1], "saved", name, lat, lon))
        for pos, member, list_type in ((1, "Favourite places.csv", "favourite"), (2, "Want to go.csv", "wishlist")):
            for i, (title, url) in enumerate(csv_records(ms[member][1])):
                m = HEX.search(url)
                if m and int(m.group(1), 16) < 2**64:
                    want_rows.add((p, member, pos, i, str(int(m.group(1), 16)), list_type, title, None, None))
    got_quarantine = {r.path: r.reason for r in jobs.archive_quarantine(spark, sf001).collect()}
    assert got_quarantine == want_quarantine
    got_rows = {tuple(r) for r in jobs.union_sources(spark, sf001).collect()}
    assert got_rows == want_rows
