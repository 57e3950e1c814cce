"""Plain-Python versions of the jobs, used as brute-force checks in tests."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

from pagedex.functions.stopwords import ENGLISH_STOP_WORDS

_STOP = set(ENGLISH_STOP_WORDS)


def terms(text: str) -> list[str]:
    return [t for t in re.findall(r"[a-z0-9_]+", text.lower()) if t not in _STOP]


def _int(s):
    try:
        return int(s.strip())
    except (TypeError, ValueError, AttributeError):
        return None


def parse_fragment(chunk_id: int, xml: str):
    """One page row of a fragment, or None when it holds no well-formed page."""
    m = re.search(r"<page>.*</page>", xml, re.S)
    if not m:
        return None
    try:
        page = ET.fromstring(m.group(0))
    except ET.ParseError:
        return None
    revs = page.findall("revision")
    last = revs[-1] if revs else None
    text_el = last.find("text") if last is not None else None
    text = (text_el.text or "") if text_el is not None else None
    if text is not None:
        text = text.strip(" \t\n\r") or None
    ts = last.findtext("timestamp") if last is not None else None
    red = page.find("redirect")
    return (chunk_id, _int(page.findtext("id")), page.findtext("title"), _int(page.findtext("ns")),
            red.get("title") if red is not None else None,
            _int(last.findtext("id")) if last is not None else None,
            dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ") if ts else None, text)


def latest(rows, key, order):
    """Per key, the row with the greatest order tuple (None ranks lowest)."""
    best = {}
    for r in rows:
        k = key(r)
        o = tuple((x is not None, x) for x in order(r))
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}
