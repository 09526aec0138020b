"""Document log-likelihood under a gated recurrent language model trained in numpy.

The next word's probability has two factors: its class, from a softmax over all
classes, and the word within its class. Frequent words fill classes of equal size by
rank and have a second softmax, also driven by the state. All other words form classes
by their last byte, in which a word counts by its share, so that any word, seen or not,
has a probability and the probabilities of all words sum to one.

Training reads every training document once, in a few rounds. In a round each task
trains on its own documents by backpropagation through windows of ``STEPS`` words,
carrying the state from window to window; then the tasks' weights are averaged, block by
block, on the cluster. Scoring carries the state through the whole document.

In both, documents follow each other in ``LANES`` lanes that advance side by side, so
that every step works on as many texts, however unlike their lengths.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.hashing import lowered_words
from flowmetrics.llm.storage import stored

HIDDEN, PER_CLASS, HEAD_CLASSES, ENDINGS = 32, 64, 48, 32
HEAD = PER_CLASS * HEAD_CLASSES
CLASSES = HEAD_CLASSES + ENDINGS
#: What stands before a text.
START = HEAD + ENDINGS
STEPS, LANES, ROUNDS = 16, 192, 3
#: Tokens scored at once: where few long texts are left, their windows grow to this.
SCORE_TOKENS = 8192
#: Words whose counts every task holds; all others are looked up by a join.
COMMON = 100_000
_END = np.uint64(1)
#: The bits of a hash below those that choose its slot.
_SLOT = np.uint64(44)
#: Runs of rows up to this length are summed together.
_SHORT = 12
_SHAPES = {"inputs": (START + 1, 2 * HIDDEN), "gates": (2 * HIDDEN, HIDDEN), "classes": (CLASSES, HIDDEN),
           "class_bias": (CLASSES,), "words": (HEAD, HIDDEN), "word_bias": (HEAD,)}
_BLOCK = 8192


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words, with an end mark after each text, the class of each by
    its last byte, and where each text begins."""
    codes, last, offsets = lowered_words(texts)
    endings = np.insert(last.astype(np.int64) % ENDINGS, offsets[1:], 0)
    return np.insert(codes, offsets[1:], _END), endings, offsets + np.arange(len(offsets))


def _parts(batches):
    """Arrow batches in parts of a bounded number of documents."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            yield batch.slice(at, 2000)


class Vocabulary:
    """The most frequent words, sorted by hash, with their counts and their rank."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((codes, -counts))
        rank = np.empty(len(codes), np.int64)
        rank[order] = np.arange(len(codes))
        by_code = np.argsort(codes)
        self.codes, self.counts, self.rank = codes[by_code], counts[by_code], rank[by_code]
        # the most frequent word of each slot is found at once, others of its slot by a search
        slots = (self.codes >> _SLOT).astype(np.int64)
        self.slots, by_rank = np.full(1 << (64 - int(_SLOT)), -1, np.int32), np.argsort(-self.rank)
        self.slots[slots[by_rank]] = by_rank
        self.crowded = np.bincount(slots, minlength=len(self.slots)) > 1

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 where unknown) and ranks (beyond ``HEAD`` where unknown)."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.full(len(codes), HEAD)
        slot = (codes >> _SLOT).astype(np.int64)
        at = self.slots[slot]
        known = self.codes[at] == codes
        rest = np.flatnonzero(~known & self.crowded[slot])
        at[rest] = np.minimum(np.searchsorted(self.codes, codes[rest]), len(self.codes) - 1)
        known[rest] = self.codes[at[rest]] == codes[rest]
        return np.where(known, self.counts[at], 0), np.where(known, self.rank[at], HEAD)

    def ids(self, codes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        rank = self.look_up(codes)[1]
        return np.where(rank < HEAD, rank, HEAD + endings)


def first_weights(vocabulary: Vocabulary, ending_totals: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights, and biases at the words' shares of the training tokens."""
    rng = np.random.default_rng(0)
    out = {name: (0.1 * rng.standard_normal(shape)).astype(np.float32) for name, shape in _SHAPES.items()}
    head = np.zeros(HEAD)
    chosen = vocabulary.rank < HEAD
    head[vocabulary.rank[chosen]] = vocabulary.counts[chosen]
    out["word_bias"] = np.log(head + 0.1).astype(np.float32)
    totals = np.r_[head.reshape(HEAD_CLASSES, -1).sum(axis=1), ending_totals]
    out["class_bias"] = np.log(totals + 0.1).astype(np.float32)
    return out


def _softmax(x: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities at ``column``, with one token per row, all exponentials, and the
    row sums that make them probabilities."""
    chosen = x[np.arange(len(x)), column]
    with np.errstate(over="ignore"):
        likely = np.exp(x)
        sums = likely @ np.ones(x.shape[1], x.dtype)
    if len(x) and not (sums.min() > 1e-30 and sums.max() < 1e30):  # out of range without a shift
        top = x.max(axis=1)
        likely = np.exp(x - top[:, None])
        chosen, sums = chosen - top, likely.sum(axis=1)
    return chosen - np.log(sums), likely, sums


def _sums_of_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each run of rows: short runs together, a row of each at a time."""
    lengths = np.diff(np.r_[starts, len(rows)])
    out = rows[starts]
    for i in range(1, _SHORT):
        longer = np.flatnonzero((lengths > i) & (lengths <= _SHORT))
        out[longer] += rows[starts[longer] + i]
    for i in np.flatnonzero(lengths > _SHORT):
        np.add.reduce(rows[starts[i] : starts[i] + lengths[i]], axis=0, out=out[i])
    return out


def _window(w: dict, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, learn: bool):
    """Run (steps, lanes) tokens; a target of -1 is none. Returns the last state, every
    target's log-likelihood (without the share within an ending) and, to learn, the
    gradients and the inputs that have any."""
    (steps, lanes), half = inputs.shape, HIDDEN
    given = np.ascontiguousarray(w["inputs"][inputs].transpose(0, 2, 1))
    given[:, :half] *= 0.5  # a gate is (1 + tanh(x / 2)) / 2
    kind, gates = given.dtype, w["gates"].copy()
    gates[:half] *= 0.5
    carry = (inputs != START).astype(kind)  # a text starts from an empty state
    states, befores, opens, news = np.empty((4, steps, half, lanes), kind)
    aheads = np.empty((steps, 2 * half, lanes), kind)
    for t in range(steps):
        before, ahead, gate, new = befores[t], aheads[t], opens[t], news[t]
        np.multiply(state, carry[t], out=before)
        np.matmul(gates, before, out=ahead)
        np.add(given[t, :half], ahead[:half], out=gate)
        np.tanh(gate, out=gate)
        gate *= 0.5
        gate += 0.5
        np.multiply(gate, ahead[half:], out=new)
        new += given[t, half:]
        np.tanh(new, out=new)
        state = np.subtract(new, before, out=states[t])
        state *= gate
        state += before

    target = targets.ravel()
    group = np.where(target < HEAD, target // PER_CLASS, target - HEAD + HEAD_CLASSES).astype(np.int8)
    order = np.argsort(group, kind="stable")[np.count_nonzero(target < 0) :]
    group, target = group[order], target[order]
    hidden = np.ones((len(order), half + 1), kind)  # the last column meets the biases
    hidden[:, :half] = states.transpose(0, 2, 1).reshape(-1, half)[order]
    scores, slope, sums = _softmax(hidden @ np.c_[w["classes"], w["class_bias"]].T, group)
    if learn:
        grad, share = {}, 1 / max(1, len(target))
        slope[np.arange(len(order)), group] -= sums
        scale = (share / sums)[:, None].astype(kind)
        both = slope.T @ (hidden * scale)
        grad["classes"], grad["class_bias"] = both[:, :half], both[:, half]
        back = slope @ w["classes"]
        back *= scale
    ends = np.searchsorted(group, np.arange(HEAD_CLASSES + 1)).tolist()
    parts = [(c, slice(*x)) for c, x in enumerate(zip(ends, ends[1:])) if x[0] < x[1]]
    words = np.c_[w["words"], w["word_bias"]].reshape(HEAD_CLASSES, PER_CLASS, -1)
    single, column = ends[-1], target[: ends[-1]] % PER_CLASS
    within = np.empty((single, PER_CLASS), kind)
    for c, own in parts:
        np.matmul(hidden[own], words[c].T, out=within[own])
    more, slope, sums = _softmax(within, column)
    scores[:single] += more
    likely = np.zeros(steps * lanes, np.float32)
    likely[order] = scores
    likely = likely.reshape(steps, lanes)
    if not learn:
        return state, likely, None, None

    slope[np.arange(single), column] -= sums
    scale = (share / sums)[:, None].astype(kind)
    scaled, both, more = hidden[:single] * scale, np.zeros_like(words), np.empty((single, half + 1), kind)
    for c, own in parts:
        np.matmul(slope[own].T, scaled[own], out=both[c])
        np.matmul(slope[own], words[c], out=more[own])
    back[:single] += more[:, :half] * scale
    both = both.reshape(HEAD, -1)
    grad["words"], grad["word_bias"] = both[:, :half], both[:, half]

    down = np.zeros((steps * lanes, half), kind)
    down[order] = back
    down = np.ascontiguousarray(down.reshape(steps, lanes, half).transpose(0, 2, 1))
    # what the slope at a state is multiplied by on its way to the gate and to the new value
    shut, bent = 1 - opens, opens * (1 - news * news)
    slopes = np.empty((steps, 2, half, lanes), kind)
    slopes[:, 0] = (bent * aheads[:, half:] + news - befores) * opens * shut
    np.multiply(bent, opens, out=slopes[:, 1])
    carried, turned = np.zeros_like(down[0]), np.ascontiguousarray(w["gates"].T)
    for t in reversed(range(steps)):
        above = down[t]
        above += carried
        slopes[t] *= above
        carried = turned @ slopes[t].reshape(2 * half, lanes)
        shut[t] *= above
        carried += shut[t]
        carried *= carry[t]
    grad["gates"] = np.matmul(slopes.reshape(steps, -1, lanes), befores.transpose(0, 2, 1)).sum(axis=0)
    np.multiply(bent, down, out=slopes[:, 1])
    order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
    met = inputs.ravel()[order]
    starts = np.flatnonzero(np.r_[True, met[1:] != met[:-1]])
    rows = slopes.reshape(steps, 2 * half, lanes).transpose(0, 2, 1).reshape(-1, 2 * half)[order]
    grad["inputs"] = np.zeros_like(w["inputs"])
    grad["inputs"][met[starts]] = _sums_of_runs(rows, starts)
    return state, likely, grad, met[starts]


def _run(w: dict, tokens: np.ndarray, before: np.ndarray, lengths: np.ndarray, squares: dict | None = None) -> np.ndarray:
    """Every token's log-likelihood, given the one before it; with ``squares`` the weights
    learn on the way. ``lengths`` cuts the tokens into lanes, which run side by side."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    likely = np.zeros(len(tokens))
    state, at, end = np.zeros((HIDDEN, len(order)), np.float32), 0, int(lengths.max(initial=0))
    while at < end:
        active = int((lengths > at).sum())
        # only learning depends on where windows end
        steps = min(end - at, STEPS if squares is not None else max(STEPS, SCORE_TOKENS // active))
        step = at + np.arange(steps)[:, None]
        live = step < lengths[:active]
        place = np.where(live, starts[:active] + step, 0)
        state, scores, grad, met = _window(
            w, state[:, :active], before[place], np.where(live, tokens[place], -1), squares is not None)
        likely[place[live]] = scores[live]
        for name, slope in (grad or {}).items():
            rows = met if name == "inputs" else slice(None)  # the others have no slope
            slope = slope[rows]
            squares[name][rows] += slope * slope
            slope *= 0.05
            slope /= np.sqrt(squares[name][rows])
            w[name][rows] -= slope
        at += steps
    return likely


def _before(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What stands before each token of documents laid end to end: a token or a text's start."""
    before = np.r_[START, tokens[:-1]]
    before[offsets[:-1]] = START
    return before


def _learn(weights: dict, tokens: np.ndarray, offsets: np.ndarray, squares: dict) -> None:
    """Learn from documents laid end to end, which begin at ``offsets``, cut into lanes of one length."""
    before = _before(tokens, offsets)
    length = -(-len(tokens) // LANES)
    cuts = np.r_[np.arange(0, len(tokens), length), len(tokens)]
    _run(weights, tokens, before, np.diff(cuts), squares)


def _likelihoods(weights: dict, documents: list[np.ndarray]) -> np.ndarray:
    """Each whole document's log-likelihood. Documents follow each other in lanes; the
    longest are dealt out first, each to the lane that is shortest so far."""
    lanes = [(0, lane, []) for lane in range(min(LANES, len(documents)))]
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        length, lane, members = lanes[0]
        members.append(i)
        heapq.heapreplace(lanes, (length + len(documents[i]), lane, members))
    order = [i for *_, members in lanes for i in members]
    tokens, offsets = np.concatenate([documents[i] for i in order]), np.cumsum([0, *(len(documents[i]) for i in order)])
    likely = _run(weights, tokens, _before(tokens, offsets), np.array([length for length, *_ in lanes]))
    out = np.empty(len(documents))
    out[order] = np.add.reduceat(likely, offsets[:-1])
    return out


def _trained(texts: DataFrame, vocabulary, weights: dict[str, np.ndarray], turn: int) -> dict[str, np.ndarray]:
    """One round: every task learns from its own texts, then the weights are averaged."""
    start = texts.sparkSession.sparkContext.broadcast(weights)

    def learn(batches):
        own = {name: x.copy() for name, x in start.value.items()}
        squares, seen = {name: np.full_like(x, 1e-5) for name, x in own.items()}, 0
        for batch in batches:
            ids, lengths = [], [0]
            for part in _parts([batch]):
                codes, endings, offsets = _tokens(part.column(0))
                ids.append(vocabulary.value.ids(codes, endings))
                lengths.extend(np.diff(offsets))
            if ids:
                _learn(own, np.concatenate(ids), np.cumsum(lengths), squares)
                seen += sum(lengths)
        if seen:
            flat = np.concatenate([own[name].ravel() for name in _SHAPES])
            blocks = [flat[i : i + _BLOCK] for i in range(0, len(flat), _BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks), pa.int64()),
                 pa.array([x.tobytes() for x in blocks], pa.binary())], names=["block", "seen", "weights"])

    def average(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for block, seen, x in zip(*(c.to_pylist() for c in batch.columns)):
                now = sums.setdefault(block, [0, 0.0])
                now[0] += seen
                now[1] = now[1] + seen * np.frombuffer(x, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([(x / n).astype(np.float32).tobytes() for n, x in sums.values()], pa.binary())],
            names=["block", "weights"])

    rows = (texts.mapInArrow(learn, "block int, seen long, weights binary").repartition("block").sortWithinPartitions("block", "seen")
            .mapInArrow(average, "block int, weights binary").collect())  # one model, whatever the corpus
    if not rows:
        return weights
    flat, out, at = np.frombuffer(b"".join(r.weights for r in sorted(rows)), np.float32), {}, 0
    for name, shape in _SHAPES.items():
        out[name] = flat[at : at + math.prod(shape)].reshape(shape).copy()
        at += math.prod(shape)
    return out


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole document, learning from those whose crc32 of the id, written as
    text, does not end in 0.

    Tokens are words (A-Z in lower case, between ASCII white space) and one end mark.
    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word shares) and
    ``score`` (log10 probability under the model). A null text is empty: an end mark only.
    Ids are integers; rows of one id are one document; rows without an id are scored as one
    held-out document each and do not take part in training.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .withColumn("held_out", held_out))
    train = texts.where("NOT held_out")

    def count(batches):
        for part in _parts(batches):
            codes, endings, _ = _tokens(part.column(0))
            codes, first, counts = np.unique(codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), pa.array(endings[first].astype(np.int8)), pa.array(counts)],
                names=["code", "ending", "n"])

    counts = stored(train.select("text").mapInArrow(count, "code long, ending byte, n long").groupBy("code")
                    .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")
    endings = {r.ending: (r.n, r.words) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    common = counts.orderBy(F.desc("n"), "code").limit(COMMON).toPandas()
    total, distinct = sum(n for n, _ in endings.values()), sum(v for _, v in endings.values())
    words = Vocabulary(common["code"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64))
    head = common.iloc[:HEAD]
    tail = np.array([endings.get(e, (0, 0)) for e in range(ENDINGS)], float)
    np.subtract.at(tail, head["ending"].to_numpy(np.int64), np.c_[head["n"], np.ones(len(head))])
    vocabulary = spark.sparkContext.broadcast(words)  # at most COMMON words

    weights = first_weights(words, tail[:, 0])
    for turn in range(ROUNDS):
        share = F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == turn
        weights = _trained(train.where(share).select("text"), vocabulary, weights, turn)
    model = spark.sparkContext.broadcast(weights)
    within = tail[:, 0] + 0.1 * (tail[:, 1] + 1)  # an ending's tokens, smoothed, with one word unseen
    log_within, base = np.log10(within), total + 0.1 * (distinct + 1)

    def score(batches):
        for batch in batches:
            documents, done = [], []
            for part in _parts([batch]):
                codes, endings, offsets = _tokens(part.column("text"))
                n, rank = vocabulary.value.look_up(codes)
                starts, lengths = offsets[:-1], np.diff(offsets)
                seen, tail = n > 0, rank >= HEAD
                documents += np.split(np.where(tail, HEAD + endings, rank).astype(np.int16), offsets[1:-1])
                smoothed = np.where(seen, np.log10(n + 0.1), 0)
                known = np.add.reduceat(smoothed, starts) - lengths * math.log10(base)
                # a word's share of its ending; those of words not seen here follow below
                shares = np.add.reduceat(np.where(tail, smoothed - log_within[endings], 0), starts)
                left = np.flatnonzero(~seen)
                owner, code = np.repeat(np.arange(len(part)), lengths)[left], codes[left]
                order = np.lexsort((code, owner))
                owner, code = owner[order], code[order]
                first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])][: len(code)])
                edges = pa.array(np.searchsorted(owner[first], np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (
                    code[first].view(np.int64), np.diff(np.r_[first, len(code)]))]
                done.append([part.column("id"), part.column("held_out"), pa.array(lengths),
                             pa.array(np.add.reduceat(seen, starts, dtype=np.int64)), pa.array(known), shares, *lists])
            # all texts of a batch at once, so that long ones run beside many others
            likely = _likelihoods(model.value, documents) / math.log(10) if documents else []
            for columns in done:
                own, likely = likely[: len(columns[0])], likely[len(columns[0]) :]
                columns[5] = pa.array(own + columns[5])
                yield pa.RecordBatch.from_arrays(
                    columns, names=["id", "held_out", "n_tokens", "n_known", "base_score", "score", "codes", "times"])

    scored = stored(texts.mapInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "codes array<long>, times array<long>"), "document_scores")
    # words outside the common ones: both scores still lack log10(count + 0.1) for each
    rest = (scored.dropDuplicates(["id"]).where("id IS NOT NULL")
            .select("id", F.explode(F.arrays_zip("codes", "times")).alias("x"))
            .select("id", F.col("x.codes").alias("code"), F.col("x.times").alias("times"))
            .join(counts.select("code", "n"), "code", "left")
            .groupBy("id").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"),
                               F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    unseen = F.when(F.col("id").isNull(), -F.aggregate("times", F.lit(0).cast("long"), lambda a, x: a + x)).otherwise(0)
    return scored.join(rest, "id", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + zero("found")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + zero("more") + unseen).alias("base_score"),
        (F.col("score") + zero("more") + unseen).alias("score"))
