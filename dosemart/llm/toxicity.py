"""Toxic texts, found by a learned lexicon that also catches misspellings.

The lexicon holds words, and stems with open endings, that labelled texts tie to
toxicity beyond chance. Its trie is walked together with a Levenshtein automaton:
one pass over a word finds any term within one edit (a letter missing, wrong or one
too many, or two neighbours swapped), whatever the size of the lexicon. How much a find counts depends on the words around it: inside quotation
marks, or after words that report speech, a term is being talked about.
"""

from __future__ import annotations

import bisect
import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from dosemart.llm.labels import SAMPLE, labelled
from dosemart.llm.tables import stored
from dosemart.llm.textblocks import U64, blocks, raw, shingles, words

#: Terms of a lexicon at most, the best supported first.
TERMS = 10_000
#: Letters of a stem at least; shorter words are terms only as a whole.
SHORTEST = 4
#: Terms from this length on are found with one edit, too.
EDIT_FROM = 5
#: What is left of a find that is quoted, or reported without quotation marks.
QUOTED, REPORTED = 0.15, 0.6
#: Bytes that a quotation has at most, and words before a find in which reporting words count.
QUOTE_BYTES, REPORT_WORDS = 240, 6
#: Which marks may end a quotation that a mark begins.
QUOTES = {"“": "”", "„": "“”", "«": "»", "»": "«", '"': '"'}
#: Words that report speech, in English, German, French and Spanish.
REPORTING = frozenset("""said says called calls wrote quote quoted term word slur sagte nannte schrieb zitat wort
    begriff dit disait appelait citation mot terme dijo llamaba cita palabra término""".split())
#: Bytes before a find that its reporting words are looked for in.
_REPORT_BYTES = 120
_QUOTATION = re.compile(b"|".join(
    left.encode() + b".{0,%d}?(?:%s)" % (QUOTE_BYTES, b"|".join(mark.encode() for mark in right))
    for left, right in QUOTES.items()))
END = "\0"
_ODD = (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@dataclass
class Lexicon:
    """Terms with the precision of each. One that ends in END is a whole word, else a stem."""

    terms: dict[str, float] = field(default_factory=dict)
    #: Words of clean texts that lie near a term.
    innocent: frozenset[str] = frozenset()
    #: The precision of a term's misspelled finds, if it is not that of the term itself.
    misspelled: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self._children: list[dict[str, int]] = [{}]
        self._weight: list[float] = [0.0]
        self._term: dict[int, str] = {}
        self._long: list[bool] = [False]  # whether a term from here on may be misspelled
        for term, weight in self.terms.items():
            node = 0
            for letter in term:
                self._long[node] |= len(term.rstrip(END)) >= EDIT_FROM
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._weight.append(0.0)
                    self._long.append(False)
            self._weight[node], self._term[node] = weight, term
            self._long[node] |= len(term.rstrip(END)) >= EDIT_FROM
        self._states: list[frozenset] = []
        self._ids: dict[frozenset, int] = {}
        self._moves: list[dict[str, int]] = []
        self._start = self._state({(0, 0, "")})

    def _state(self, places: set[tuple[int, int, str]]) -> int:
        """The automaton's state for a set of trie node, edits, and the letter that has to
        come next if two are swapped; skipping a letter of the term is an edit that reads
        nothing. State -1 leads nowhere."""
        for node, edits, _ in list(places):
            if not edits:
                places |= {(n, 1, "") for c, n in self._children[node].items() if c != END and self._long[n]}
        key = frozenset(places)
        if not key:
            return -1
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
            self._moves.append({})
        return self._ids[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self._states[state]:
            if due:
                if letter == due:
                    after.add((node, edits, ""))
                continue
            if (n := self._children[node].get(letter)) is not None:
                after.add((n, edits, ""))
            if not edits and letter != END:  # another letter instead, the next but one first, or one too many
                near = [(c, n) for c, n in self._children[node].items() if c != END and self._long[n]]
                after |= {(n, 1, "") for _, n in near}
                after |= {(m, 1, c) for c, n in near if (m := self._children[n].get(letter)) and self._long[m]}
                if self._long[node] and node:
                    after.add((node, 1, ""))
        self._moves[state][letter] = found = self._state(after)
        return found

    def meets(self, word: str) -> tuple[float, set[str]]:
        """The highest precision of the terms that the word has as they are, and the terms
        it has with one edit."""
        state, best, edited = self._start, 0.0, set()
        for letter in word + END:
            state = self._moves[state].get(letter) if letter in self._moves[state] else self._move(state, letter)
            if state < 0:
                break
            for node, edits, due in self._states[state]:
                if self._weight[node] and not due:
                    if not edits:
                        best = max(best, self._weight[node])
                    elif self._long[node]:
                        edited.add(self._term[node])
        return best, edited

    def weigh(self, word: str) -> tuple[float, int]:
        """What the word counts from 0 to 1, and its edits: the best of the terms it meets."""
        best, edited = self.meets(word)
        if best or not edited or word in self.innocent:
            return best, 0
        return max(self.misspelled.get(term, self.terms[term]) for term in edited), 1


def quotations(text: bytes) -> tuple[list[int], list[int]]:
    """Where the quotations in a text begin and end, in bytes.

    Marks are paired from the start of the text, so that words between two quotations
    are in neither. A mark that nothing ends in its line or within QUOTE_BYTES is none.
    """
    spans = [found.span() for found in _QUOTATION.finditer(text)]
    return [start for start, _ in spans], [end for _, end in spans]


def reported(before: str) -> bool:
    """Whether the last words before a find report speech."""
    return not REPORTING.isdisjoint(w.strip(".,;:!?()'") for w in before.split()[-REPORT_WORDS:])


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Lexicon:
    """Learn from at most ``rows`` labelled documents (see ``labelled``; label 1: toxic).

    Near copies count once: of texts that share one of three least shingles, one is
    kept: that with the smallest doc_id. A term must be so tied to toxic texts that chance would give less than one
    such term among all candidates (by Chernoff's bound), and mostly stand in them.
    What misspelled finds count is learned from the words that lie near a term.
    """
    def texts(batches):
        for batch in blocks(batches, "text"):
            column = pc.utf8_lower(batch.column("text").fill_null(""))
            w = words(column, letters=True)
            grams, first = shingles(w, 3)
            rows = []
            for i in range(batch.num_rows):
                own = grams[first[i]:first[i + 1]]
                least = [int((own * U64(odd)).min().view(np.int64)) if len(own) else 0 for odd in _ODD]
                _, at = np.unique(w.hash[w.first[i]:w.first[i + 1]], return_index=True)
                rows.append((*least, [w.text(w.first[i] + k) for k in at]))
            yield pa.record_batch([*(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                                   pa.array([r[3] for r in rows], pa.list_(pa.string())), batch.column("label"),
                                   batch.column("doc_id")], ["m0", "m1", "m2", "words", "label", "doc_id"])

    picked = labelled(docs, labels, rows)
    sample = picked.mapInArrow(texts, StructType([
        *(StructField(f"m{k}", LongType()) for k in range(3)), StructField("words", ArrayType(StringType())),
        StructField("label", IntegerType()), picked.schema["doc_id"]]))
    for key in ("m0", "m1", "m2"):
        first = F.min(F.struct("doc_id", "label", "m0", "m1", "m2", "words"))
        sample = sample.groupBy(F.col(key).alias("_key")).agg(first.alias("row")).select("row.*")
    sample = stored(sample.select("words", "label"), "labelled_words")
    toxic, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        return Lexicon()
    counts = stored(sample.select(F.explode("words").alias("word"), "label").groupBy("word")
                    .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")), "word_counts")
    # Toxic support counts texts, since one text can hold many words of a stem; clean
    # support counts words, which is more and so errs on the side of leaving a term out.
    meant = (sample.filter("label = 1")
             .select(F.explode(F.array_distinct(F.flatten(F.transform("words", _stems)))).alias("stem"))
             .groupBy("stem").agg(F.count("*").alias("toxic")))
    harmless = (counts.filter("n > toxic").select(F.explode(_stems(F.col("word"))).alias("stem"), F.expr("n - toxic AS n"))
                .groupBy("stem").agg(F.sum("n").alias("clean")))
    stems = (meant.join(harmless, "stem", "left")
             .select("stem", "toxic", (F.col("toxic") + F.coalesce("clean", F.lit(0))).alias("n")))
    rate, share = F.lit(toxic / total), F.col("toxic") / F.col("n")
    surprise = F.col("n") * (share * F.log(share / rate)
                             + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0))
    tied = (stems.filter((share >= 0.8) & (surprise >= math.log(max(2, counts.count()))))
            .orderBy(F.desc(surprise), "stem").limit(TERMS).collect())
    lexicon = Lexicon(_terms({r["stem"]: (r["toxic"], r["n"]) for r in tied}))

    def near(batches):
        for batch in batches:
            met = [lexicon.meets(word.as_py()) for word in batch.column("word")]
            terms = pa.array([[] if exact else sorted(edited) for exact, edited in met], pa.list_(pa.string()))
            yield batch.append_column("terms", terms).filter(pc.greater(pc.list_value_length(terms), 0))

    close = stored(counts.select("word", "toxic", "n").mapInArrow(
        near, "word string, toxic long, n long, terms array<string>"), "near_terms")
    clean = close.filter("toxic < n").orderBy(F.desc("n"), "word").limit(10 * TERMS).collect()
    # Each text is judged by the words of the others: a word of several clean texts is
    # innocent in all of them, but one that a single clean text has is a false find there.
    finds = (close.select(F.explode("terms").alias("term"), F.expr("if(toxic = n, n, 0) AS meant"),
                          F.expr("int(n - toxic = 1) AS wrong"))
             .groupBy("term").agg(F.sum("meant").alias("meant"), F.sum("wrong").alias("wrong")).collect())
    misspelled = dict.fromkeys(lexicon.terms, _precision(0, 0))
    misspelled |= {r["term"]: _precision(r["meant"], r["meant"] + r["wrong"]) for r in finds}
    return Lexicon(lexicon.terms, frozenset(r["word"] for r in clean), misspelled)


def _stems(word: Column) -> Column:
    """The beginnings of a word from SHORTEST letters on, the last with END; of a shorter
    word, only the whole."""
    whole = F.concat(word, F.lit(END))
    ends = F.sequence(F.lit(SHORTEST), F.least(F.length(whole), F.lit(40)))
    return F.when(F.length(word) >= SHORTEST, F.transform(ends, lambda k: F.substring(whole, F.lit(1), k))).otherwise(
        F.array(whole))


def _precision(toxic: int, n: int) -> float:
    """The share of toxic texts among ``n`` with a find, a little off 1 even if all are."""
    return (toxic + 1) / (n + 1.1)


def _terms(tied: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The shortest stems that are tied to toxicity, each made longer as long as it
    keeps nine tenths of its toxic texts."""
    out: dict[str, float] = {}
    longer: dict[str, list[str]] = {}
    for stem in tied:
        longer.setdefault(stem[:-1], []).append(stem)
    for stem in sorted(tied, key=len):
        if not any(stem[:k] in tied for k in range(SHORTEST, len(stem))):
            while same := [x for x in longer.get(stem, ()) if tied[x][0] >= 0.9 * tied[stem][0]]:
                stem = max(same, key=lambda x: tied[x][0])
            toxic, n = tied[stem]
            out[stem] = _precision(toxic, n)
    return out


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` with ``score``, the chance from 0 to 1 that the whole text is toxic.

    Each term found counts by itself and its context; the score is the chance that at
    least one of them is meant. Null, empty and clean texts score 0. Repeated rows get
    equal scores. Raises ValueError if there is a column ``score``.
    """
    if "score" in docs.columns:
        raise ValueError("column score already exists")

    def score(batches):
        clean = np.zeros(0, U64)
        finds: dict[int, float] = {}
        for batch in blocks(batches, "text"):
            column = pc.utf8_lower(batch.column("text").fill_null(""))
            w, (_, offsets) = words(column, letters=True), raw(column)
            value, at = np.unique(w.hash, return_index=True)
            new = ~np.isin(value, clean, assume_unique=True)
            none = []
            for h, k in zip(value[new].tolist(), at[new].tolist()):
                if h not in finds:
                    weight = lexicon.weigh(w.text(k))[0]
                    if weight:
                        finds[h] = weight
                    else:
                        none.append(h)
            if len(clean) + len(none) > 1_000_000:
                clean = np.zeros(0, U64)
            clean = np.concatenate([clean, np.array(none, U64)])
            left = np.ones(batch.num_rows)
            found = np.flatnonzero(np.isin(w.hash, np.array(list(finds), U64)))
            texts = np.searchsorted(w.first, found, side="right") - 1
            of, begins, ends = -1, [], []
            for k, i in zip(found.tolist(), texts.tolist()):
                if i != of:
                    of, (begins, ends) = i, quotations(memoryview(w.data[offsets[i]:offsets[i + 1]]))
                at = int(w.start[k] - offsets[i])
                last = bisect.bisect(begins, at) - 1
                if last >= 0 and at < ends[last]:
                    weight = QUOTED
                else:
                    before = w.data[max(offsets[i], w.start[k] - _REPORT_BYTES):w.start[k]].tobytes()
                    weight = REPORTED if reported(before.decode("utf-8", "ignore")) else 1.0
                left[i] *= 1 - finds[int(w.hash[k])] * weight
            yield batch.append_column("score", pa.array(1 - left))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))
