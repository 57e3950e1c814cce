import re
from collections import Counter

from pagedex.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, sentences


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i for k, w in enumerate(windows) if counts[w] > 1 for i in range(k, k + 8)}
    n = len(words)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), n < 20 or 100 * len(repeated) > 30 * n


def test_counts_equal_a_plain_count(spark):
    texts = [*sentences(21, 80, 5), *sentences(22, 40, 500), *ODD_TEXTS, "a | b\na | b\n\n\n#$ <x>\na | b", "é è\n é è\né è"]
    for r in quality.judge_documents(documents(spark, texts)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(texts[r.doc_id]), r.doc_id


#: Made-up lines, one kind each.
PROSE = [
    "The river was higher than anyone in the village had expected that year.",
    "On Sundays the bells could be heard as far away as the old mill.",
    "Grain was cheap, so most farmers kept their harvest until the spring.",
    "Only the northern road stayed open when the first heavy snow fell.",
]
MENU = "Home | News | Sport | Weather | Contact"
NOISE = "wins&&& big%%% money$$$ now*** free### cash&&&"
SHOUT = "BUY THIS NOW BEFORE IT IS GONE FOREVER!!"


def test_bad_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    good, mixed = "\n".join(PROSE), "\n".join([MENU, *PROSE, "We use cookies. Read our privacy policy.", "Next"])
    bad = "\n".join([NOISE, SHOUT, MENU, PROSE[0], NOISE + " more", SHOUT + " now"])
    docs = documents(spark, [good, mixed, bad, None, "stutter " * 40])
    out = quality.clean_documents(docs)
    assert out.schema == docs.schema
    assert {r.doc_id: r.text for r in out.collect()} == {0: good, 1: good}
    assert quality.clean_documents(docs.limit(0)).count() == 0
