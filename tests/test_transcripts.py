import datetime as dt
import re

import pandas as pd
import pytest

from tidemark import jobs


def _title(m):
    if m["meeting_title"]:
        return m["meeting_title"]
    return m["title"] if m["title"] is not None else "Untitled"


def _render_by_hand(m):
    lines = [f"MEETING: {_title(m)}", f"DATE: {m['created_at']}", f"RECORDING_ID: {m['recording_id']}",
             f"URL: {m['url']}",
             "INVITEES: " + ", ".join((i["email"] or "") for i in m["calendar_invitees"]), "=" * 80, ""]
    for t in m["transcript"]:
        lines.append(f"[{t['timestamp']}] {t['speaker']['display_name']}: {t['text']}")
    safe = "".join(c if c.isalnum() or c in " -_" else "_" for c in _title(m))[:50].strip(" ")
    return "\n".join(lines), f"{m['created_at'].split('T')[0]}_{m['recording_id']}_{safe}.txt"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rendered_meetings_match_a_plain_loop(spark, data_dir, folder):
    raw = pd.read_parquet(f"{data_dir}/{folder}/meetings.parquet").drop_duplicates("recording_id")
    want_docs = {}
    for m in raw.to_dict("records"):
        if m["transcript"] is None or len(m["transcript"]) == 0:
            continue
        text, name = _render_by_hand(m)
        want_docs[m["recording_id"]] = (text, name)
    root = f"{data_dir}/{folder}"
    got_docs = {r.recording_id: (r.text, r.file) for r in jobs.render_transcripts(spark, root).collect()}
    assert got_docs == want_docs


def _docs(spark, texts):
    return spark.createDataFrame([(i, f"f{i}.txt", t) for i, t in enumerate(texts)],
                                 "recording_id long, file string, text string")


# A made-up signing secret and deliveries for the test.
SECRET = "whsec_" + "c2VjcmV0LWtleS1mb3ItdGVzdHM="


@pytest.mark.parametrize("job", [jobs.ingest_new_meetings, jobs.filter_meetings, jobs.embed_chunks,
                                 jobs.index_status, jobs.build_context])
def test_reports_have_rows(spark, sf_dir, job):
    assert job(spark, sf_dir).count() > 0
