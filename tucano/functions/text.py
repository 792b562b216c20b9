"""Text normalisation used by the warehouse loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A city is split into maximal runs of letters/decimal digits and runs of
# everything else; each letter/digit run is capitalised on its own.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def strip_blanks(c: Column) -> Column:
    """Remove U+0020 blanks at both ends; tabs and other spaces stay."""
    return F.btrim(c, F.lit(" "))


def upper_stripped(c: Column) -> Column:
    """Blank-strip then upper-case, as country and region are stored."""
    return F.upper(strip_blanks(c))


def title_words(c: Column) -> Column:
    """Capitalise every run of letters and digits, lower-casing the rest of it.

    Unlike ``initcap`` a word starts after any character that is not a letter
    or digit, so ``embu-guaçu`` becomes ``Embu-Guaçu`` and ``d'oeste`` becomes
    ``D'Oeste``.  Nothing is trimmed and every character keeps its position.
    """
    runs = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 0)

    def first(w: Column) -> Column:
        """The capital of the first letter; one without a single capital (``ß``) stays."""
        letter = F.substring(w, 1, 1)
        return F.when(F.length(F.upper(letter)) == 1, F.upper(letter)).otherwise(letter)

    cap = F.transform(runs, lambda w: F.concat(first(w), F.lower(w.substr(F.lit(2), F.length(w)))))
    return F.when(c.isNotNull(), F.array_join(cap, ""))


def truncate_chars(c: Column, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(c, 1, n)


def source_feed(source: Column) -> Column:
    """The feed of a raw source tag: the text before the first ':'."""
    return F.substring_index(source, ":", 1)


def url_host(url: Column) -> Column:
    """Host of a URL: text between '://' and the next '/', lower-cased."""
    return F.lower(F.regexp_extract(url, r"^[^:]*://([^/]*)", 1))
