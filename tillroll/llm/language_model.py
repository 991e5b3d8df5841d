"""Scoring texts with prediction by partial matching over bytes.

The model is a trie of byte contexts, counted over all training texts. A byte
is predicted from the longest context in the trie. If that context never saw
the byte, the model pays for an escape and tries the next shorter context,
where the bytes that the longer one knew are excluded. An escape costs half a
count for each distinct byte seen (PPM method D).

A text is scored as its lower-cased words with one space between them and an
end mark, so probabilities of all word sequences add up to one. Beside the
model's score each text gets that of a smoothed word-frequency model, the
plain yardstick.

Counting is a combined aggregate over the corpus and grows with it. All counts
are kept in written tables. The trie that the tasks hold is bounded: contexts
must have been seen often enough for at most ``MAX_CONTEXTS`` of them to remain.
Bytes that it can't predict as the whole model does are looked up in a join, so
the bound changes no score. Words are looked up in a bounded
broadcast table of the most frequent ones, and in a join for all others.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged, worker_model
from tillroll.llm.words import LOWER

#: Bytes of context, and bits of one symbol in a packed run (0 pads, byte b is b + 1).
ORDER = 5
_BITS = 9
MAX_CONTEXTS = 200_000
#: Most frequent words that every task holds.
FREQUENT_WORDS = 100_000
_PIECE = 1 << 20
_START = b"\n"


def _stream(words: list[bytes]) -> bytes:
    """The scored form of a text, behind the mark that its first byte has as context."""
    return _START + b" ".join(words) + _START


def _count_rows(batches):
    """Runs of ORDER + 1 symbols and words of the training texts, with their counts."""
    for batch in batches:
        counts: dict[bytes, int] = {}
        packed, pieces, held = [], [], 0
        for text in [*batch.column("text"), None]:
            if text is not None:
                words = (text.as_py() or b"").translate(LOWER).split()
                for word in words:
                    counts[word] = counts.get(word, 0) + 1
                pieces.append(_stream(words))
                held += len(pieces[-1])
            if pieces and (text is None or held > 4 * _PIECE):
                packed.append(_runs(pieces))
                pieces, held = [], 0
        keys = np.concatenate([p[0] for p in packed] + [np.empty(0, np.int64)])
        times = np.concatenate([p[1] for p in packed] + [np.empty(0, np.int64)])
        yield pa.record_batch(
            {
                "run": pa.array(np.concatenate([keys, np.full(len(counts), -1)])),
                "word": pa.array([None] * len(keys) + list(counts), pa.binary()),
                "n": pa.array(np.concatenate([times, np.fromiter(counts.values(), np.int64, len(counts))])),
            }
        )


def _runs(streams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) + ORDER for s in streams])
    symbols = np.zeros(int(lengths.sum()) + ORDER, np.int64)
    inside = np.ones(len(symbols), bool)
    for k in range(ORDER):
        inside[np.cumsum(lengths) - 1 - k] = False
    inside[-ORDER:] = False
    symbols[inside] = np.frombuffer(b"".join(streams), np.uint8).astype(np.int64) + 1
    size = len(symbols) - ORDER
    keys = np.zeros(size, np.int64)
    for k in range(ORDER + 1):
        keys = (keys << _BITS) | symbols[k : k + size]
    return np.unique(keys[inside[:size]], return_counts=True)


class ContextTrie:
    """Byte contexts with all that scoring needs, as flat arrays.

    ``levels`` holds, for each length from 1 to ORDER + 1, the sorted packed
    runs and their counts. Every run's parts must be present too. If rare runs
    are left out, ``totals`` holds the sorted packed contexts and how often any
    byte follows each; bytes that need a missing run then get no probability.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], totals: tuple[np.ndarray, np.ndarray] | None = None):
        alphabet = levels[0][0]
        self.symbol = np.full(257, len(alphabet), np.intp)
        self.symbol[alphabet] = np.arange(len(alphabet))
        self.symbol = self.symbol[1:]
        first = np.cumsum([1, *(len(keys) for keys, _ in levels)])
        contexts = first[-2]
        self.dead = contexts
        first[-1] += 1
        starts = [*first[:-2], contexts + 1]
        count = np.zeros(contexts + 1 + len(levels[-1][0]))
        suffix = np.zeros(len(count), np.intp)
        self.child = np.full((contexts + 1, len(alphabet) + 1), self.dead, np.int32)
        total, distinct = np.zeros(contexts + 1), np.zeros(contexts + 1)
        shared = np.zeros(contexts + 1)
        for k, (keys, times) in enumerate(levels):
            node = starts[k] + np.arange(len(keys))
            count[node] = times
            parent = np.zeros(len(keys), np.intp) if k == 0 else starts[k - 1] + np.searchsorted(levels[k - 1][0], keys >> _BITS)
            if k:
                suffix[node] = starts[k - 1] + np.searchsorted(levels[k - 1][0], keys & ((1 << (_BITS * k)) - 1))
            self.child[parent, self.symbol[(keys & 511) - 1]] = node
            np.add.at(total, parent, times)
            np.add.at(distinct, parent, 1)
            if k:
                np.add.at(shared, parent, count[suffix[node]])
        above = suffix[: contexts + 1]
        left, kinds = total[above] - shared, distinct[above] - distinct
        with np.errstate(divide="ignore", invalid="ignore"):
            self.seen = np.log10(np.maximum(count - 0.5, 0.5)).astype(np.float32)
            self.total = np.log10(total)
            self.escape = np.log10(distinct / (2 * total))
            self.left = np.log10(left)
            self.pass_on = np.where(kinds > 0, np.log10(kinds / (2 * left)), 0.0)
        self.alive = distinct > 0
        self.unseen = -np.log10(max(1, 256 - len(alphabet)))
        parents = np.searchsorted(levels[-2][0], levels[-1][0] >> _BITS) + starts[-2]
        self.direct = np.zeros(len(count), np.float32)
        self.direct[contexts + 1 :] = self.seen[contexts + 1 :] - self.total[parents]
        self.partial = totals is not None
        for k, (keys, _) in enumerate(levels if totals else []):
            node = starts[k] + np.arange(len(keys))
            if len(keys):
                self.direct[node] = self.seen[node] - np.log10(totals[1][np.searchsorted(totals[0], keys >> _BITS)])

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of each byte, given those before it up to the last start.

        NaN where the answer needs runs that were left out.
        """
        symbols = self.symbol[data]
        nodes = [np.zeros(len(data), np.int32)]
        for _ in range(ORDER + 1):
            before = np.empty(len(data), np.int32)
            before[1:] = nodes[-1][:-1]
            before[starts] = 0 if len(nodes) == 1 else self.dead
            nodes.append(self.child[before, symbols])
        result = self.direct[nodes[-1]].astype(np.float64)
        rest = np.flatnonzero(nodes[-1] == self.dead)
        if self.partial:
            result[rest] = np.nan
            for k in range(ORDER):
                at = starts[np.diff([*starts, len(data)]) > k] + k
                node = nodes[k + 1][at]
                result[at] = np.where(node != self.dead, self.direct[node], np.nan)
            return result
        result[rest] = self._with_escapes(nodes, rest, np.isin(rest, starts))
        return result

    def _with_escapes(self, nodes: list[np.ndarray], at: np.ndarray, first: np.ndarray) -> np.ndarray:
        after = np.full(len(at), self.unseen)
        found = after
        for k in range(ORDER + 1):
            context = np.where(first, self.dead, nodes[k][at - 1]) if k else np.zeros(len(at), np.intp)
            alive = self.alive[context]
            seen = nodes[k + 1][at]
            known = seen != self.dead
            if k:
                shorter = nodes[k][at]
                after = np.where(shorter != self.dead, self.seen[shorter] - self.left[context], self.pass_on[context] + after)
            here = np.where(known, self.seen[seen] - self.total[context], self.escape[context] + after)
            found = np.where(alive, here, found)
        return found

    def score(self, streams: list[bytes], missing: list[tuple[np.ndarray, np.ndarray]] | None = None) -> np.ndarray:
        """log10 probability of each stream after its start mark.

        Bytes without a probability are left out of it; their streams' numbers
        and packed runs are added to ``missing``.
        """
        scores = np.zeros(len(streams))
        missing = [] if missing is None else missing
        pieces, owners, skips, held = [], [], [], 0
        for i, stream in enumerate(streams):
            for at in range(0, len(stream), _PIECE):
                begin = max(0, at - ORDER)
                pieces.append(stream[begin : at + _PIECE])
                owners.append(i)
                skips.append(max(1, at - begin))
                held += len(pieces[-1])
                if held >= _PIECE:
                    self._add(scores, pieces, owners, skips, missing)
                    pieces, owners, skips, held = [], [], [], 0
        if pieces:
            self._add(scores, pieces, owners, skips, missing)
        return scores

    def _add(self, scores: np.ndarray, pieces: list[bytes], owners: list[int], skips: list[int], missing: list) -> None:
        starts = np.cumsum([0, *(len(p) for p in pieces[:-1])])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        values = self.log_probabilities(data, starts)
        for k in range(max(skips)):
            values[starts[np.array(skips) > k] + k] = 0
        at = np.flatnonzero(np.isnan(values))
        if len(at):
            piece = np.searchsorted(starts, at, "right") - 1
            runs = np.zeros(len(at), np.int64)
            for k in range(ORDER, -1, -1):
                runs = (runs << _BITS) | np.where(at - k >= starts[piece], data[at - k].astype(np.int64) + 1, 0)
            missing.append((np.array(owners)[piece], runs))
            values[at] = 0
        np.add.at(scores, owners, np.add.reduceat(values, starts))


def _tables(runs: DataFrame) -> list[DataFrame]:
    """(run, n): the counts of all runs, one table for each length from 1 to ORDER + 1."""
    tables = [runs]
    for _ in range(ORDER):
        shorter = tables[-1].groupBy(F.shiftright("run", _BITS).alias("run")).agg(F.sum("n").alias("n"))
        tables.append(staged(shorter, "runs"))
    return [t.where(F.col("run").bitwiseAND(511) > 0) for t in reversed(tables)]


def _levels(tables: list[DataFrame], max_contexts: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Counts of the runs of each length that were seen often enough to fit, and how often that is."""
    sizes = _union(tables[:-1]).groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, held = 100_001, 0
    for row in sizes:
        held += row["count"]
        if held > max_contexts:
            break
        least = row["n"]
    if held <= max_contexts:
        least = 1
    found = []
    for table in tables:
        kept = table.where(F.col("n") >= least).toArrow()
        keys, times = kept.column("run").to_numpy(), kept.column("n").to_numpy()
        order = np.argsort(keys)
        found.append((keys[order], times[order]))
    return found, least


def _union(tables: list[DataFrame]) -> DataFrame:
    every = tables[0]
    for table in tables[1:]:
        every = every.union(table)
    return every


def _without_first(run: Column) -> Column:
    """A packed run without its first symbol."""
    shorter = F.lit(0).cast("long")
    for k in range(1, ORDER + 1):
        shorter = F.when(run >= 1 << (_BITS * k), run.bitwiseAND((1 << (_BITS * k)) - 1)).otherwise(shorter)
    return shorter


def _contexts(runs: DataFrame) -> DataFrame:
    """(context, total, kinds, shared): how often any byte follows, how many
    different ones, and how often those follow the next shorter context."""
    shorter = runs.select(F.col("run").alias("shorter"), F.col("n").alias("above"))
    found = runs.withColumn("shorter", _without_first(F.col("run"))).join(shorter, "shorter", "left")
    return found.groupBy(F.shiftright("run", _BITS).alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"), F.sum("above").alias("shared"))


def _looked_up(wanted: DataFrame, runs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(run, log): log10 probability of the last byte of each distinct ``run`` after the others."""
    none = F.lit(None).cast("long")
    # Contexts have negative keys, so that one join finds both.
    facts = runs.select(F.col("run").alias("key"), "n", none.alias("total"), none.alias("kinds"), none.alias("shared"))
    facts = facts.union(contexts.select(-F.col("context") - 1, none, "total", "kinds", "shared"))
    masks = [(1 << (_BITS * (k + 1))) - 1 for k in range(ORDER + 1)]
    keys = []
    for k, mask in enumerate(masks):
        # A run at the start of a text is short and has no longer contexts.
        part = F.when(F.col("run") >= (1 << (_BITS * k)), F.col("run").bitwiseAND(mask))
        keys += [F.struct(F.lit(k).alias("k"), part.alias("key")), F.struct(F.lit(k).alias("k"), (-F.shiftright(part, _BITS) - 1).alias("key"))]
    asked = wanted.select("run", F.explode(F.array(*keys)).alias("x")).select("run", "x.k", "x.key").where("key is not null")
    # Every run asks for the shortest contexts; they are few and sent to all tasks.
    short = F.abs("key") <= 1 << (2 * _BITS)
    found = asked.where(short).join(F.broadcast(facts.where(short)), "key").union(asked.where(~short).join(facts.where(~short), "key"))
    names = ("n", "total", "kinds", "shared")
    row = found.groupBy("run").agg(*(F.max(F.when(F.col("k") == k, F.col(name))).alias(f"{name}{k}") for k in range(ORDER + 1) for name in names))
    col = lambda name, k: F.col(f"{name}{k}")
    after = -F.log10(F.greatest(F.lit(1), 256 - col("kinds", 0)))
    log = after
    for k in range(ORDER + 1):
        if k:
            left, kinds = col("total", k - 1) - col("shared", k), col("kinds", k - 1) - col("kinds", k)
            pass_on = F.when(kinds > 0, F.log10(kinds / (2 * left))).otherwise(0.0)
            after = F.when(col("n", k - 1).isNotNull(), F.log10(col("n", k - 1) - 0.5) - F.log10(left)).otherwise(pass_on + after)
        escape = F.log10(col("kinds", k) / (2 * col("total", k)))
        here = F.when(col("n", k).isNotNull(), F.log10(col("n", k) - 0.5) - F.log10(col("total", k))).otherwise(escape + after)
        log = F.when(col("total", k).isNotNull(), here).otherwise(log)
    return row.select("run", log.alias("log"))


def _score_rows(levels, frequent):
    def run(batches):
        trie = worker_model(levels.value["id"], lambda: ContextTrie(levels.value["levels"], levels.value["totals"]))
        known = frequent.value
        for batch in batches:
            texts = [(t.as_py() or b"").translate(LOWER).split() for t in batch.column("text")]
            logs, common = [], []
            for words in texts:
                found = [known[w] for w in words if w in known]
                common.append(len(found))
                logs.append(float(np.sum(found)) if found else 0.0)
            missing = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            scores = trie.score([_stream(w) for w in texts], missing)
            owners, runs = (np.concatenate(x) for x in zip(*missing, strict=True))
            ends = np.cumsum([0, *np.bincount(owners, minlength=len(texts))])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array([len(w) + 1 for w in texts], pa.int64()),
                    "common": pa.array(common, pa.int64()),
                    "common_score": pa.array(logs, pa.float64()),
                    "score": pa.array(scores),
                    "missing": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs[np.argsort(owners, kind="stable")])),
                }
            )

    return run


def _other_words(frequent):
    """Arrow map: the words of each text outside the frequent ones, with counts."""

    def run(batches):
        known = frequent.value
        for batch in batches:
            ids, words, times = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                counts: dict[bytes, int] = {}
                for word in (text.as_py() or b"").translate(LOWER).split():
                    if word not in known:
                        counts[word] = counts.get(word, 0) + 1
                ids += [doc] * len(counts)
                words += counts
                times += counts.values()
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "word": pa.array(words, pa.binary()), "times": pa.array(times, pa.int64())})

    return run


def score_documents(documents: DataFrame, training: Column, max_contexts: int = MAX_CONTEXTS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Returns per doc_id: n_tokens (words and one end), n_known (tokens that
    occur in training texts), train_tokens, base_score (word frequencies with
    half a count added) and score, both log10 probabilities. A null or blank
    text is only an end. A doc_id names one text: repeated rows give one
    result, but each counts in training. Rows without a doc_id are left out.
    Without training rows every byte and word is unknown.
    """
    spark = documents.sparkSession
    own = documents.where("doc_id is not null").withColumn("trains", F.coalesce(training, F.lit(False)))
    texts = own.select("doc_id", F.col("text").cast("binary").alias("text"), "trains")
    learned = texts.where("trains")
    counts = learned.select("text").mapInArrow(_count_rows, "run long, word binary, n long")
    counts = staged(counts.groupBy("run", "word").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("run = -1").select("word", "n")
    ends = learned.count()
    held = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    tokens, distinct = held["n"] + ends, held["distinct"] + (ends > 0)
    whole = tokens + 0.5 * (distinct + 1)

    context = spark.sparkContext
    tables = _tables(counts.where("run >= 0").select("run", "n"))
    held_levels, least = _levels(tables, max_contexts)
    levels = {"id": uuid.uuid4().hex, "levels": held_levels, "totals": None}
    if least > 1:
        contexts = staged(_contexts(_union(tables)), "contexts")
        totals = contexts.where((F.col("total") >= least) | (F.col("context") == 0)).select("context", "total").orderBy("context").toArrow()
        levels["totals"] = tuple(totals.column(name).to_numpy() for name in ("context", "total"))
    top = words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    logs = np.log10((top.column("n").to_numpy() + 0.5) / whole)
    frequent = context.broadcast(dict(zip(top.column("word").to_pylist(), logs.tolist(), strict=True)))

    schema = "doc_id long, n_tokens long, common long, common_score double, score double, missing array<long>"
    scored = texts.select("doc_id", "text").mapInArrow(_score_rows(context.broadcast(levels), frequent), schema)
    unscored = None
    if least > 1:
        scored = staged(scored, "scored")
        unscored = scored.select("doc_id", F.explode("missing").alias("run"))
        priced = _looked_up(unscored.select("run").distinct(), _union(tables), contexts)
        unscored = unscored.join(priced, "run").groupBy("doc_id").agg(F.sum("log").alias("missing_score"))
    scored = scored.drop("missing")
    scored = scored.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in scored.columns[1:]), F.count(F.lit(1)).alias("copies"))
    if unscored is not None:
        scored = scored.join(unscored, "doc_id", "left").withColumn("score", F.col("score") + F.coalesce("missing_score", F.lit(0.0)) / F.col("copies"))
    other = texts.select("doc_id", "text").mapInArrow(_other_words(frequent), "doc_id long, word binary, times long")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(whole))
    other = other.join(words, "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare"),
        F.sum(F.col("times") * log).alias("rare_score"),
    )
    end = float(np.log10((ends + 0.5) / whole))
    share = lambda name: F.coalesce(name, F.lit(0)) / F.col("copies")
    return scored.join(other, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + share("rare") + F.lit(int(ends > 0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + share("rare_score") + end).alias("base_score"),
        "score",
    )
