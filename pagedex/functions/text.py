"""Column functions for text: tokenizing, stop words, extracts, links, overlap.

Every function here maps Columns to a Column built only from Spark SQL
expressions, so it runs inside the JVM (whole-stage codegen where Spark
supports it) and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagedex.functions.stopwords import ENGLISH_STOP_WORDS

# A term is a maximal run of these characters in the lower-cased text.
TERM_PATTERN = "[a-z0-9_]+"

# Link prefix of a result page; the page slug and id are appended.
DEFAULT_BASE_URL = "http://en.wikipedia.org/wiki/"

# White space as both Java and RE2 regular expressions understand it.
_WS = "[\\t\\n\\x0B\\f\\r ]"

# Comments, <ref> elements (self-closed or paired) and innermost {{...}}
# templates: one pass removes every one of them, leftmost first.
MARKUP_TO_DROP = ("(?s)<!--.*?-->|<ref(" + _WS + "[^>]*)?/>|<ref(" + _WS + "[^>]*)?>.*?</ref>"
                  "|\\{\\{[^{}]*\\}\\}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str, pattern: str = TERM_PATTERN) -> Column:
    """Lower-case ``text`` and return its maximal runs of ``pattern``, in order.

    Characters outside the pattern separate tokens, so ``"Café isn't"`` gives
    ``[caf, isn, t]``. Empty tokens never occur. A null text gives null.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(pattern), 0)


def remove_stop_words(tokens: Column | str, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from an array of tokens, keeping order and repeats."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def document_terms(text: Column | str, pattern: str = TERM_PATTERN,
                   words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Index terms of a document: tokens of the lower-cased text minus stop words."""
    return remove_stop_words(tokenize(text, pattern), words)


def split_camel_case(name: Column | str) -> Column:
    """Split an identifier into lower-case words at ASCII capitals, digits and spaces.

    A space goes before every ``A-Z`` and ``0-9``; only ``A-Z`` is lower-cased;
    the result is split on single spaces with empty pieces dropped. So
    ``HTTPServer`` gives ``[h, t, t, p, server]`` and ``snake_case`` stays whole.
    """
    spaced = F.regexp_replace(_col(name), "([A-Z0-9])", " $1")
    lowered = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, " "), lambda w: w != "")


def space_words(s: Column | str) -> Column:
    """The pieces of a lower-cased string split on single spaces (empty pieces kept)."""
    return F.split(F.lower(_col(s)), " ")


def word_overlap(a: Column | str, b: Column | str) -> Column:
    """True if two strings share a word after lower-casing and splitting on spaces.

    Punctuation stays attached to words, and two empty pieces (from a leading,
    trailing or doubled space) count as a shared word. Null when either side is
    null; callers treat that as no match.
    """
    return F.arrays_overlap(space_words(a), space_words(b))


def valid_query(query: Column | str) -> Column:
    """A query is valid when it is non-null and holds a non-white-space character."""
    q = _col(query)
    return q.isNotNull() & q.rlike("[^\\t\\n\\x0B\\f\\r ]")


def query_pieces(query: Column | str) -> Column:
    """Distinct pieces of a query split on single spaces, with no other analysis."""
    return F.array_distinct(F.split(_col(query), " "))


def intro_extract(text: Column | str, n: int = 10) -> Column:
    """Plain-text extract of the first ``n`` sentences of a page's introduction.

    1. Drop everything from the first line that starts with ``==``.
    2. Four passes, innermost first, removing ``<!-- -->`` comments, ``<ref>``
       elements (self-closed or paired) and ``{{...}}`` templates.
    3. Replace ``[[a|b]]`` by ``b`` and ``[[a]]`` by ``a``; delete runs of two or
       more apostrophes and any remaining tags.
    4. Collapse white space to single spaces and trim.
    5. Cut after every ``.``, ``!`` or ``?`` followed by a space and keep the
       first ``n`` pieces, joined by single spaces.
    """
    s = F.regexp_replace(_col(text), "(?s)(^|\\n)==.*", "")
    for _ in range(4):
        s = F.regexp_replace(s, MARKUP_TO_DROP, "")
    s = F.regexp_replace(s, "\\[\\[(?:[^\\[\\]]*\\|)?([^\\[\\]|]*)\\]\\]", "$1")
    s = F.regexp_replace(s, "''+", "")
    s = F.regexp_replace(s, "<[^>]*>", "")
    s = F.trim(F.regexp_replace(s, _WS + "+", " "))
    # After step 4 no newline is left, so it can mark the sentence breaks.
    pieces = F.split(F.regexp_replace(s, "([.!?]) ", "$1\n"), "\n")
    return F.array_join(F.slice(pieces, 1, n), " ")


def title_slug(title: Column | str) -> Column:
    """URL slug of a title: lower-cased, spaces replaced by underscores, not escaped."""
    return F.translate(F.lower(_col(title)), " ", "_")


def result_url(title: Column | str, page_id: Column | str, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Link of a result page: ``base_url + slug + '?curid=' + id``."""
    return F.concat(F.lit(base_url), title_slug(title), F.lit("?curid="), _col(page_id).cast("string"))


# A redirect's text: optional leading white space, '#redirect' in any case,
# optional spaces, then a link whose target runs to the next ']]'.
_REDIRECT = "(?is)^" + _WS + "*#redirect *\\[\\[(.*?)\\]\\]"


def is_redirect_text(text: Column | str) -> Column:
    """True when the text starts with ``#redirect`` (any case) after white space."""
    return _col(text).rlike("(?i)^" + _WS + "*#redirect")


def redirect_target(text: Column | str) -> Column:
    """Target title of a redirect text, or null when the text is not a redirect.

    The target is the link text up to ``]]``, cut before any ``|`` or ``#``
    and trimmed.
    """
    t = _col(text)
    raw = F.regexp_extract(t, _REDIRECT, 1)
    cut = F.trim(F.regexp_extract(raw, "^([^|#]*)", 1))
    return F.when(t.rlike(_REDIRECT), cut)


def upper_first(s: Column | str) -> Column:
    """The string with its first character upper-cased (MediaWiki title form)."""
    c = _col(s)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
