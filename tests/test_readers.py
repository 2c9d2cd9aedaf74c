"""The report-file and insight-document readers against plain-Python readings of the same tables."""

from __future__ import annotations

import csv
import json
import math
import os
import re

import pandas as pd
import pytest

from kpiflow import runs

from compare import assert_same_rows, spark_rows

ALIASES = {
    "market": ("market", "country"),
    "metric": ("metric", "kpi"),
    "period": ("period",),
    "value": ("value", "amount", "current", "current_value"),
    "previous": ("previous", "prev", "prior"),
    "target": ("target",),
    "tenure_band": ("tenure_band", "ftd_group"),
    "diff_absolute": ("diff_absolute", "delta", "diff_abs", "difference_absolute"),
    "diff_percentage": ("diff_percentage", "diff%", "diff %", "diff_%", "diffpct", "diffpercent", "diff percent"),
}
NAME = re.compile(r"(\d{4}-\d{2}-\d{2})_(summary-[A-Za-z]+)-(.+)-(\d+)\.csv$")
MARKETS = ("ALL", "GCC", "BET", "AE", "QA", "SA", "JO", "BH", "KW", "EG", "NZ", "Others")
PERIODS = ("Yesterday", "7 days", "30 days", "MTD")


def _number(text):
    try:
        v = float(text.strip())
    except (AttributeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _blank(text):
    return text.strip() if text is not None and text.strip() != "" else None


def _market(text):
    return "Others" if text is not None and text.upper() == "OTHERS" else text


def _period(text):
    return {"daily": "Yesterday", "weekly": "7 days", "monthly": "30 days"}.get(text.lower(), text) if text else "Yesterday"


def _metric(text):
    if text is None:
        return None
    low = text.lower()
    return "DEPs" if low in ("deposits", "deps", "deposit") else "STAKE" if low == "stake" else text


def conformed_by_hand(tables_dir: str) -> pd.DataFrame:
    lines = pd.read_parquet(os.path.join(tables_dir, "report_lines.parquet")).drop_duplicates(["file_path", "line_no"])
    out = []
    for path, f in lines.groupby("file_path"):
        raw = {int(r.line_no): bytes(r.raw) for r in f.itertuples()}
        try:
            text = {k: v.decode("utf-8") for k, v in raw.items()}
        except UnicodeDecodeError:
            text = {k: v.decode("latin-1") for k, v in raw.items()}
        text = {k: v.rstrip("\r\n") for k, v in text.items()}
        if 0 not in text:
            continue
        header = [h.strip().lower() for h in next(csv.reader([text[0]]))]
        pos = {c: next((header.index(a) for a in al if a in header), None) for c, al in ALIASES.items()}
        m = NAME.search(path.rsplit("/", 1)[-1])
        for no, line in text.items():
            if no == 0 or line.strip() == "":
                continue
            fields = next(csv.reader([line]))
            pick = {c: (fields[p] if p is not None and p < len(fields) else None) for c, p in pos.items()}
            out.append(
                {
                    "file_path": path,
                    "line_no": no,
                    "family": m.group(2),
                    "run_date": pd.Timestamp(m.group(1)).date(),
                    "market": _market(_blank(pick["market"])) or _market(m.group(3)),
                    "period": _period(_blank(pick["period"])),
                    "metric": _metric(_blank(pick["metric"])),
                    "tenure_band": _blank(pick["tenure_band"]),
                    **{c: _number(pick[c]) for c in ("value", "previous", "target", "diff_absolute", "diff_percentage")},
                }
            )
    return pd.DataFrame(out)


def _match(keys, labels):
    """Canonical label -> raw key: exact, else by case, else by case and spaces; the best level wins."""
    best = {}
    for k in keys:
        for level, f in enumerate((lambda s: s, str.lower, lambda s: re.sub(r"\s+", "", s.lower()))):
            hit = next((lbl for lbl in labels if f(lbl) == f(k)), None)
            if hit is not None:
                cand = (level, k)
                if hit not in best or cand < best[hit]:
                    best[hit] = cand
                break
    return {lbl: k for lbl, (_, k) in best.items()}


def slots_by_hand(tables_dir: str) -> pd.DataFrame:
    files = pd.read_parquet(os.path.join(tables_dir, "insight_files.parquet"))
    newest = files.sort_values(["modified_at", "file_path"]).iloc[-1]
    doc = json.loads(newest.body)
    out = []
    for market, mkey in _match(doc, MARKETS).items():
        periods = doc[mkey]
        for period, pkey in _match(periods, PERIODS).items():
            body = periods[pkey]
            bullets = body.get("bullets") if isinstance(body, dict) else None
            for i, b in enumerate((bullets or [])[:4]):
                if isinstance(b, dict):
                    metric = b.get("metric") if b.get("metric") is not None else "Insight"
                    title = b.get("title") if b.get("title") is not None else (b["metric"] + " anomaly" if b.get("metric") is not None else "Insight")
                    text = b.get("text") if b.get("text") is not None else ""
                else:
                    word = re.search(r"—\s*(\w+)", b, re.ASCII)
                    metric = word.group(1) if word else "Insight"
                    title, text = metric + " anomaly", b
                out.append({"market": market, "period": period, "slot": i + 1, "metric": metric, "title": title, "text": text})
    return pd.DataFrame(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conformed_report_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(runs.conform_report_files(spark, tables)), conformed_by_hand(tables), ["file_path", "line_no"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_snapshot_keeps_newest_files(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = conformed_by_hand(tables)
    files = pd.read_parquet(os.path.join(tables, "report_lines.parquet"))[["file_path", "modified_at"]].drop_duplicates()
    rows = rows.merge(files, on="file_path")
    rows["file_market"] = rows.file_path.map(lambda p: _market(NAME.search(p.rsplit("/", 1)[-1]).group(3)))
    newest = rows.sort_values(["run_date", "modified_at", "file_path"]).groupby(["family", "file_market"]).file_path.last()
    expected = rows[rows.file_path.isin(set(newest))].drop(columns=["modified_at", "file_market"])
    assert_same_rows(spark_rows(runs.latest_report_snapshot(spark, tables)), expected, ["file_path", "line_no"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insight_slots(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(runs.insight_slots(spark, tables)), slots_by_hand(tables), ["market", "period", "slot"])
