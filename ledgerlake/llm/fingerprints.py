"""Document fingerprints from chains of content words that follow common words.

Common words (anchors) stand at the same places however a page is framed, so the chain of
content words after each one marks a spot of the text. Long stretches without anchors, such as
lists, have spots at words whose hash falls in a fixed class. A fingerprint is the set of these
spots. Sets are classed by length: those of distant classes cannot be alike, so only sets
of the same or neighbouring classes are intersected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors: frequent function words of English, German, French and Spanish.
ANCHORS = ("the", "is", "was", "to", "and", "der", "die", "und", "ist", "le", "les", "et", "est", "el", "los", "que", "y")
CHAIN = 3
#: Characters without an anchor that make a long stretch, and classes of words, of which one marks spots there.
STRETCH, CLASSES = 200, 4
#: Stands before a content word that follows an anchor.
_SPOT = "\u0001"


def signatures(text: Column, anchors: tuple[str, ...] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes of the chains in the whole text (array of int).

    A chain is up to `chain` words from the one after an anchor; a run of anchors counts as
    one. In a long stretch without anchors, chains start at the words of one hash class. A text
    without any chain has one signature, of all its characters; so have null and empty texts,
    which are alike.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    marked = F.regexp_replace(words, rf" (?:(?:{'|'.join(anchors)}) )++", f" {_SPOT}")  # ++: long runs need no stack
    chains = F.regexp_extract_all(marked, F.lit(rf"{_SPOT}(?=([^ ]+(?: [^ ]+){{0,{chain - 1}}}))"), F.lit(1))
    # Only looked for right after an anchor, or each character of a shorter stretch would start a search.
    stretches = F.regexp_extract_all(marked, F.lit(rf"(?<![^{_SPOT}])[^{_SPOT}]{{{STRETCH},}}+"), F.lit(0))
    chains = F.concat(chains, F.flatten(F.transform(stretches, lambda s: _by_class(F.split(F.trim(s), " "), chain))))
    whole = F.array(F.hash(text))
    return F.transform(F.array(chains), lambda found: F.when(
        F.size(found) > 0, F.array_sort(F.array_distinct(F.transform(found, lambda c: F.hash(c))))).otherwise(whole))[0]


def _by_class(words: Column, chain: int) -> Column:
    """The chains that start at words of one hash class.

    As the one element of an array, the words are split once and not again for each chain.
    """
    def following(split: Column) -> Column:
        return F.transform(split, lambda word, at: F.when(
            F.pmod(F.hash(word), F.lit(CLASSES)) == 0, F.array_join(F.slice(split, at + 1, chain), " ")))

    return F.filter(F.transform(F.array(words), following)[0], lambda found: found.isNotNull())


def fingerprint(of: Column) -> Column:
    """The set of signatures as text: eight hexadecimal digits for each."""
    return F.array_join(F.transform(of, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def length_class(of: Column, least: float) -> Column:
    """Sets whose classes differ by more than 1 have a Jaccard similarity under `least`."""
    return F.floor(F.log(F.size(of)) / math.log(1 / least))


def likeness(left: Column, right: Column, least: float) -> Column:
    """Jaccard similarity of two signature sets; under `least` it counts as 0."""
    shared = F.size(F.array_intersect(left, right))
    jaccard = shared / (F.size(left) + F.size(right) - shared)
    near = F.abs(length_class(left, least) - length_class(right, least)) <= 1
    return F.when(near & (F.least(F.size(left), F.size(right)) >= least * F.greatest(F.size(left), F.size(right))),
                  F.when(jaccard >= least, jaccard).otherwise(0.0)).otherwise(0.0)


def compare_texts(texts: DataFrame, text: str, others: tuple[str, ...], least: float = 0.02) -> DataFrame:
    """Adds, for the text and each other text of a row, `<name>_signatures`, and for each
    other text `near_<name>`, its likeness to the first."""
    for name in (text, *others):
        texts = texts.withColumn(f"{name}_signatures", signatures(F.col(name)))
    return texts.withColumns({
        f"near_{name}": likeness(F.col(f"{text}_signatures"), F.col(f"{name}_signatures"), least) for name in others})
