"""Score texts by masked pseudo-likelihood: how well each token follows from those on both sides.

Tokens are runs of letters and digits, or of other visible characters, in lower
case.  The first bits of a token's hash are its code.  A small network adds up one vector
per neighbour, scaled by side and distance, bends the sum, and predicts the code bit by
bit; without context, each bit has the odds that it has in the corpus.  A token gets its
code's probability times its own share of the code, from counts of every token of the
corpus.  So each token, however rare, depends on its neighbours and has a probability of
its own.  The model carries the counts of the most frequent tokens; all others are looked
up in a table that is joined by shuffle, so it may grow with the corpus.

Training is data-parallel.  Each task starts from the current weights, learns to
predict every token of its share of the corpus from the tokens around it, and returns
its weights; the average over all tasks starts the next round.  Every document takes
part in one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm import wordarrays as wa
from mentionlens.llm.textmap import map_texts
from mentionlens.session import fresh_folder

BITS, HALF, SIDE, HIDDEN = 12, 6, 3, 24
CODES = 2 ** BITS
NEIGHBOURS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
#: A vector per code and one for places outside the text; a scale per neighbour; the weights of both halves' decisions.
SHAPES = [(CODES + 1, HIDDEN), (HIDDEN, len(NEIGHBOURS)), (BITS // HALF * 2 ** HALF, HIDDEN)]
SPREADS = [0.1, 1.0, 0.1]
BATCH, RATE, ROUNDS = 4096, 0.07, 2
#: The model carries the counts of at most this many tokens.
CARRIED = 100_000
#: Log-likelihoods are added up as whole numbers of this size, so that sums don't depend on the order of rows.
UNIT = 2.0 ** -30


#: By bit and code: the row of the weights that decides, 1 or -1 for the code's own bit, and the log-odds of that bit.
Decisions = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class MaskedModel:
    weights: list[np.ndarray]
    #: how many tokens of the corpus have each code
    code_sizes: np.ndarray
    #: hashes of the most frequent tokens, sorted, and the logarithms of their counts
    tokens: np.ndarray
    logs: np.ndarray
    #: folder of the table ``(token, n)``, how often the corpus has each token
    counts: str

    def decisions(self) -> Decisions:
        """For every code, its way through the decisions, whose odds without context are those of the corpus."""
        code = np.arange(CODES)
        rows, signs, odds = [], [], []
        for bit in range(BITS):
            half, depth = divmod(bit, HALF)
            before = code >> (BITS - bit)
            rows.append(half * 2 ** HALF + 2 ** depth + before % 2 ** depth)
            signs.append((code >> (BITS - bit - 1)) % 2 * 2 - 1)
            n = (self.code_sizes + 1.0).reshape(2 ** bit, 2, -1).sum(axis=2)
            odds.append(signs[-1] * np.log(n[:, 1] / n[:, 0])[before])
        # Places outside the text are no predictions: always right, whatever the weights.
        pad = lambda table, value: np.pad(np.array(table), ((0, 0), (0, 1)), constant_values=value)
        return pad(rows, 0), pad(signs, 0).astype(np.float32), pad(odds, np.inf).astype(np.float32)


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each token."""
    points, text_starts = wa.code_points(texts)
    points = wa.lowered()[points]
    starts, ends = wa.runs(wa.kinds()[points])
    return wa.rows_of(starts, text_starts), wa.run_hashes(points, starts, ends)


def codes_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _laid_out(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all texts in one line, with ``SIDE`` outside places around each text, and where each token stands."""
    place = np.arange(len(row)) + SIDE * np.cumsum(np.diff(row, prepend=-1) != 0)
    line = np.full(place[-1] + SIDE + 1 if len(place) else 0, CODES)
    line[place] = codes_of(hashes)
    return line, place


def _stretches(line: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of the line to predict at once, with their neighbours, and where each part's neighbours begin."""
    for a in range(0, len(line) - 2 * SIDE, BATCH):
        yield a, line[a:a + BATCH + 2 * SIDE]


def _forward(weights: list[np.ndarray], decisions: Decisions, line: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all but the ``SIDE`` outermost places of ``line``, the steps to each decision's odds against the right bit.

    Arrays have a column per place, so that numpy works along them.
    """
    vectors, scales, out = weights
    held, size = vectors.take(line, axis=0).T.copy(), len(line) - 2 * SIDE
    total = np.zeros((HIDDEN, size), np.float32)
    for i, d in enumerate(NEIGHBOURS):
        total += held[:, SIDE + d:SIDE + d + size] * scales[:, i:i + 1]
    hidden = total / (1 + np.abs(total))
    rows, signs, odds = (table.take(line[SIDE:-SIDE], axis=1) for table in decisions)
    cells = rows * size + np.arange(size)
    right = (out @ hidden).take(cells) * signs + odds
    return held, total, hidden, cells, signs, np.exp(-np.clip(right, -50, 50))


def train_batch(weights: list[np.ndarray], squares: list[np.ndarray], decisions: Decisions, line: np.ndarray) -> None:
    """One step on the log-probability of all tokens but the outermost of ``line``, each weight with its own falling rate."""
    held, total, hidden, cells, signs, against = _forward(weights, decisions, line)
    size = len(line) - 2 * SIDE
    error = np.zeros((len(weights[2]), size), np.float32)
    error.put(cells, signs * (against / (1 + against) / -max(np.count_nonzero(line[SIDE:-SIDE] < CODES), 1)))
    back = (weights[2].T @ error) / (1 + np.abs(total)) ** 2
    spread, scales = np.zeros_like(held), np.empty_like(weights[1])
    for i, d in enumerate(NEIGHBOURS):
        part = slice(SIDE + d, SIDE + d + size)
        spread[:, part] += back * weights[1][:, i:i + 1]
        scales[:, i] = np.einsum("ij,ij->i", back, held[:, part])
    # Only the codes in the line change: sorted by code, each one's sum is one stretch.
    order = np.argsort(line, kind="stable")
    firsts = np.flatnonzero(np.diff(line[order], prepend=-1))
    vectors = np.add.reduceat(spread.take(order, axis=1), firsts, axis=1).T
    for w, s, at, g in zip(weights, squares, (line[order[firsts]], slice(None), slice(None)), (vectors, scales, error @ hidden.T)):
        fallen = s[at] + g * g
        s[at] = fallen
        w[at] -= RATE * g / (np.sqrt(fallen) + 1e-6)


def fit_masked_model(docs: DataFrame, text_col: str = "text") -> MaskedModel:
    """Learn from every text of ``docs``.

    The driver gets how often each code occurs, the counts of at most ``CARRIED`` tokens
    and, per round, one averaged set of weights.  Without any text all codes stay equally likely.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [token_hashes(held)[1] for _, held in wa.text_slices(batch["text"].tolist())]
            if found:
                token, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"token": token.view(np.int64), "n": n})

    path = fresh_folder(docs.sparkSession, "token-counts")
    texts.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    code_sizes = np.zeros(CODES, np.int64)
    for code, n in counts.groupBy(F.shiftrightunsigned("token", 64 - BITS)).agg(F.sum("n")).collect():
        code_sizes[code] = n
    # Whole levels of frequency, from the highest down, as long as they fit.
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for found, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        held += n
        if held > CARRIED:
            break
        least = found
    top = counts.where(F.lit(False) if least is None else level >= least).orderBy("token").toPandas()
    hashes = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    start = np.random.default_rng(3)
    weights = [start.normal(0, spread, shape).astype(np.float32) for spread, shape in zip(SPREADS, SHAPES)]
    model = MaskedModel(weights, code_sizes, hashes[order], np.log(top["n"].to_numpy(float))[order], path)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, squares, learned = [w.copy() for w in model.weights], [np.full(s, 1e-8, np.float32) for s in SHAPES], 0
        decisions = model.decisions()
        for batch in batches:
            for _, held in wa.text_slices(batch["text"].tolist()):
                line, place = _laid_out(*token_hashes(held))
                for _, part in _stretches(line):
                    train_batch(own, squares, decisions, part)
                learned += len(place)
        if learned:
            flat = np.concatenate([w.ravel() for w in own]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(flat)), "w": flat * learned, "n": learned})

    for turn in range(ROUNDS):
        mean = (texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
                .mapInPandas(train, "place int, w double, n long")
                .groupBy("place").agg((F.sum("w") / F.sum("n")).alias("w")).toPandas().sort_values("place"))
        if len(mean):
            parts = np.split(mean["w"].to_numpy(np.float32), np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1])
            model.weights = [p.reshape(s) for p, s in zip(parts, SHAPES)]
    return model


def masked_scores(texts: list[str | None], model: MaskedModel) -> dict:
    """Tokens of each text, their log-likelihood, and those whose counts the model lacks, taken as tokens that the corpus has once."""
    total, tokens, rarer = np.zeros(len(texts)), np.zeros(len(texts), np.int64), []
    decisions = model.decisions()
    # One more than the code has: the share of all tokens that the corpus lacks.
    code_logs = np.log(model.code_sizes + 1)
    for first, held in wa.text_slices(texts):
        row, hashes = token_hashes(held)
        line, place = _laid_out(row, hashes)
        logs = np.zeros(len(line))
        for a, part in _stretches(line):
            against = _forward(model.weights, decisions, part)[-1]
            logs[a + SIDE:a + len(part) - SIDE] = -np.log(np.prod(1 + against, axis=0, dtype=float))
        logs = logs[place] - code_logs[line[place]]
        rare = np.ones(len(row), bool)
        if len(model.tokens):
            at = np.minimum(np.searchsorted(model.tokens, hashes), len(model.tokens) - 1)
            rare = model.tokens[at] != hashes
            logs += np.where(rare, 0, model.logs[at])
        total[first:first + len(held)] = np.bincount(row, weights=logs, minlength=len(held))
        tokens[first:first + len(held)] = np.bincount(row, minlength=len(held))
        rarer += np.split(hashes[rare].view(np.int64), np.searchsorted(row[rare], np.arange(1, len(held))))
    return {"n_tokens": tokens, "units": np.rint(total / UNIT).astype(np.int64), "rarer": rarer}


def score_masked(docs: DataFrame, model: MaskedModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_tokens``, ``log_likelihood`` (sum over all tokens) and ``per_token``, its mean.

    A missing or empty text has no tokens, likelihood 0 and no mean.  Repeated rows are
    each scored.
    """
    keyed = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id")).alias("key"),
                        F.col(text_col).alias("text"))
    scored = map_texts(keyed, "key", "text", "n_tokens long, units long, rarer array<long>",
                       lambda texts: masked_scores(texts, model))
    # A row per rarer token; the first of each document also carries what the document has once.
    spread = scored.select("key", "n_tokens", "units", F.posexplode_outer("rarer").alias("nth", "token"))
    once = F.coalesce("nth", F.lit(0)) == 0
    # A document without any is spread by its row number, which no token's hash is likely to equal.
    spread = spread.select("key.row", F.coalesce("token", "key.row").alias("token"), *[F.when(once, F.col(c)).alias(a) for c, a in
                                                 (("key.id", "id"), ("n_tokens", "n_tokens"), ("units", "units"))])
    # Tokens that the corpus has once add nothing: log 1 is 0.
    counts = (docs.sparkSession.read.parquet(model.counts).where("n > 1")
              .select("token", F.round(F.log("n") / UNIT).cast("long").alias("more")))
    total = F.sum(F.coalesce("units", F.lit(0)) + F.coalesce("more", F.lit(0))) * UNIT
    return (spread.join(counts.hint("shuffle_hash"), "token", "left").groupBy("row")
            .agg(F.first("id", ignorenulls=True).alias(id_col), F.sum("n_tokens").alias("n_tokens"),
                 total.alias("log_likelihood"))
            .select(id_col, "n_tokens", "log_likelihood",
                    F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("per_token")))
