"""Finding credentials: fixed patterns, and a character network for what they miss.

Patterns find assignments, access keys and long hexadecimal strings.  Any other run of key
characters is a candidate if it is long, or has a digit or a capital inside.  A small convolutional
network, in numpy, reads each candidate with the text around it.  It learns from made-up
examples and from the corpus' own findings: candidates that a pattern covers against those that none does.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.secret_examples import labelled_examples
from tastegrid.llm.texts import numbered, read_documents, slices, with_text_columns
from tastegrid.operators.common import cut_lineage

KINDS = ("assign", "access", "hex", "learned")
WORDS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = "[A-Za-z0-9+/_.-]"
CANDIDATE = re.compile(rf"(?<!{KEY})(?={KEY}{{16}}|{KEY}*[0-9]|{KEY}*[a-z][A-Z]){KEY}{{8,}}={{0,2}}")
LEAST_VALUE = 6

#: What the network reads: so many characters of a candidate at a time, and so many on either side.
VALUE, AROUND = 64, 24
WIDTH, FILTERS, EMBEDDING, EPOCHS, BATCH, RATE = 5, 32, 8, 12, 64, 0.003
#: It starts from a fit on about so many distinct findings and so many distinct other candidates.  If there are more,
#: it then reads all of them, so many at a time and so many times over.
SAMPLE, PART, ROUNDS = 4000, 8192, 3
#: Logits are counted in steps of one in so many when the threshold is set on all candidates.
STEPS = 256
#: So many made-up secrets, and as many lookalikes, are added.
EXAMPLES = 2000
#: Share of the findings set aside for calibration that its threshold must let pass.
RECALL = 0.98


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Runs that may be keys; ``known`` if a pattern covers part of it.  ``spans`` are in order."""
    at, reach = 0, 0  # spans that start before the candidate's end, and how far they go
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(spans) and spans[at][0] < end:
            at, reach = at + 1, max(reach, spans[at][2])
        yield {"start": start, "end": end, "known": start < reach,
               "before": text[max(0, start - AROUND):start], "value": m[0], "after": text[end:end + AROUND]}


def _scan():
    def scan(texts: pa.Array) -> dict:
        out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "base", "others")}
        for text in texts.to_pylist():
            spans = pattern_spans(text)
            for kind, name in enumerate(("n_assign", "n_access", "n_hex")):
                out[name].append(sum(k == kind for _, k, _ in spans))
            out["base_sha256"].append(hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest())
            out["base"].append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            out["others"].append(list(candidates(text, spans)))
        return out
    return scan


def encode(before: str, value: str, after: str) -> np.ndarray:
    """One row per VALUE characters of the candidate: context, value and context, as small numbers (0: nothing there)."""
    codes = lambda s: [min(ord(c), 127) for c in s]
    rows = np.zeros((max(1, -(-len(value) // VALUE)), VALUE + 2 * AROUND), np.uint8)
    for k, row in enumerate(rows):
        part = codes(value[k * VALUE:(k + 1) * VALUE])
        row[AROUND - len(before):AROUND] = codes(before)
        row[AROUND:AROUND + len(part)] = part
        row[AROUND + VALUE:AROUND + VALUE + len(after)] = codes(after)
    return rows


class CharacterNetwork:
    """Embedding, one convolution, the strongest response inside and outside the candidate, and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {
            "embedding": rng.normal(0, 0.5, (128, EMBEDDING)), "filters": rng.normal(0, 0.2, (WIDTH * EMBEDDING, FILTERS)),
            "offsets": np.zeros(FILTERS), "output": rng.normal(0, 0.2, 2 * FILTERS), "bias": np.zeros(1)}
        self.heat, self.threshold, self.precision = 1.0, 0.5, None
        places = np.arange(VALUE + 2 * AROUND - WIDTH + 1)
        inside = (places >= AROUND) & (places + WIDTH <= AROUND + VALUE)
        self.regions = [np.flatnonzero(inside), np.flatnonzero(~inside)]

    def forward(self, x: np.ndarray) -> tuple:
        w = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1)
        seen = w["embedding"][windows].reshape(*windows.shape[:2], -1)
        response = np.maximum(seen @ w["filters"] + w["offsets"], 0)
        tops = [region[response[:, region].argmax(1)] for region in self.regions]
        features = np.concatenate([np.take_along_axis(response, top[:, None], 1)[:, 0] for top in tops], 1)
        return windows, seen, tops, features, features @ w["output"] + w["bias"][0]

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        windows, seen, tops, features, logit = self.forward(x)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight / len(y)
        back = np.outer(error, self.weights["output"]) * (features > 0)
        out = {"output": features.T @ error, "bias": np.array([error.sum()]), "offsets": np.zeros(FILTERS),
               "filters": np.zeros_like(self.weights["filters"]), "embedding": np.zeros_like(self.weights["embedding"])}
        row = np.arange(len(x))[:, None]
        for top, part in zip(tops, (back[:, :FILTERS], back[:, FILTERS:])):
            out["offsets"] += part.sum(0)
            out["filters"] += np.einsum("nfi,nf->if", seen[row, top], part)
            spread = part[:, :, None] * self.weights["filters"].T[None]
            np.add.at(out["embedding"], windows[row, top].reshape(-1), spread.reshape(-1, EMBEDDING))
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 5, epochs: int = EPOCHS, balanced: bool = False) -> None:
        """Adam on shuffled batches; every other finding is read in a foreign context, so that its own shape must tell.

        If ``balanced``, findings weigh as much as all others together.
        """
        weight = np.ones(len(y))
        if balanced and 0 < y.sum() < len(y):
            weight = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(order), BATCH):
                part, step = x[order[at:at + BATCH]].copy(), step + 1
                swapped, others = rng.random(len(part)) < 0.5, x[rng.integers(0, len(x), len(part))]
                for side in (slice(0, AROUND), slice(AROUND + VALUE, None)):
                    part[swapped, side] = others[swapped, side]
                for k, g in self.gradients(part, y[order[at:at + BATCH]], weight[order[at:at + BATCH]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= RATE * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Set the scale and the threshold on candidates and their labels."""
        self.calibrate_counts(self.logits(x), y, np.ones(len(y)))

    def calibrate_counts(self, logits: np.ndarray, y: np.ndarray, count: np.ndarray) -> None:
        """Scale the logits to the least loss; the threshold is the highest that lets RECALL of the findings pass.

        ``count`` candidates have each logit and label.  ``precision`` is the share of findings among those that pass.
        """
        loss = lambda heat: np.average(np.logaddexp(0, np.where(y > 0, -logits, logits) * heat), weights=count)
        self.heat = min((2.0 ** (k / 2) for k in range(-6, 5)), key=loss)
        chance = self.scaled(logits)
        order = np.flatnonzero(y > 0)[np.argsort(chance[y > 0], kind="stable")]
        upto = np.cumsum(count[order])
        self.threshold = float(chance[order[np.searchsorted(upto, np.floor((upto[-1] - 1) * (1 - RECALL)), side="right")]])
        passed = chance >= self.threshold
        self.precision = float((y * count)[passed].sum() / count[passed].sum())
        logging.getLogger(__name__).info("threshold %.3f, precision %.3f on %d candidates", self.threshold, self.precision, count.sum())

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(x[i:i + 256])[-1] for i in range(0, len(x), 256)])

    def scaled(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits * self.heat, -30, 30)))

    def chance(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(self.logits(x))


def _encoded(rows: list[Row]) -> tuple[np.ndarray, np.ndarray]:
    """What the network reads of candidates of up to VALUE characters, and their labels."""
    return np.concatenate([encode(r.before, r.value, r.after) for r in rows]), np.array([r.known for r in rows], float)


def _aside(value: str) -> bool:
    """Whether a value is kept for calibration; copies of a value stay on one side."""
    return hashlib.md5(value.encode()).digest()[0] % 5 == 0


def _parts(found: DataFrame, n: int) -> DataFrame:
    """All ``n`` candidates as the network reads them, about PART to a row: x, and a byte each for y and aside."""
    def pack(rows: pa.Table) -> pa.Table:
        rows = [Row(**r) for r in rows.sort_by([(c, "ascending") for c in ("value", "before", "after")]).to_pylist()]
        x, y = _encoded(rows)
        columns = x.tobytes(), y.astype(np.uint8).tobytes(), bytes(_aside(r.value) for r in rows)
        return pa.table({name: pa.array([c], pa.binary()) for name, c in zip(("x", "y", "aside"), columns)})

    part = F.pmod(F.xxhash64("value", "before", "after"), F.lit(-(-n // PART)))
    packed = cut_lineage(found.groupBy(part.alias("part")).applyInArrow(pack, "x binary, y binary, aside binary"))
    return packed.repartition(min(-(-n // PART), 4 * found.sparkSession.sparkContext.defaultParallelism))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield (np.frombuffer(row["x"], np.uint8).reshape(-1, VALUE + 2 * AROUND), np.frombuffer(row["y"], np.uint8).astype(float),
                   np.frombuffer(row["aside"], np.uint8) > 0)


def _fit_parts(network: CharacterNetwork, parts: DataFrame, x: np.ndarray, y: np.ndarray, first: CharacterNetwork | None, sure: bool = False) -> None:
    """Go on from ``network`` with all candidates that are not set aside: each part moves a copy, and the mean is the next start.

    Every part also reads the examples ``x``, ``y``.  Others than findings are left out if ``sure``, or if ``first`` takes them for secrets.
    """
    names = list(network.weights)
    for number in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for px, py, aside in _unpacked(batches):
                use = ~aside & ((py > 0) | (not sure))
                if first and not sure:
                    use &= (py > 0) | (first.chance(px) < 0.5)
                px, py = np.concatenate([px[use], x]), np.concatenate([py[use], y])
                if len(py):
                    copy = CharacterNetwork()
                    copy.weights = {k: w.copy() for k, w in network.weights.items()}
                    copy.fit(px, py, number, 1, True)
                    flat = np.concatenate([copy.weights[k].ravel() for k in names])
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * len(py)), pa.array(np.full(len(flat), float(len(py))))],
                                                     names=["at", "weight", "n"])
        moved = parts.mapInArrow(learn, "at bigint, weight double, n double").groupBy("at").agg(F.sum("weight") / F.sum("n")).collect()
        if not moved:
            return
        flat, start = np.array([w for _, w in sorted(moved)]), 0
        for k in names:
            size = network.weights[k].size
            network.weights[k], start = flat[start:start + size].reshape(network.weights[k].shape), start + size


def _calibrate_parts(network: CharacterNetwork, parts: DataFrame, x: np.ndarray, y: np.ndarray, first: CharacterNetwork | None) -> None:
    """Set the threshold on all candidates that are set aside and the examples ``x``, ``y``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for px, py, use in _unpacked(batches):
            if first:
                use = use & ((py > 0) | (first.chance(px) < 0.5))
            if use.any():
                step = np.floor(np.clip(network.logits(px[use]), -30, 30) * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(py[use])], names=["step", "y"])

    counted = parts.mapInArrow(count, "step bigint, y double").groupBy("step", "y").count().collect()
    logits, labels, n = (np.array([r[i] for r in counted], float) for i in range(3))
    logits, labels = np.concatenate([logits / STEPS, network.logits(x) if len(x) else []]), np.concatenate([labels, y])
    if len(set(labels)) == 2:
        network.calibrate_counts(logits, labels, np.concatenate([n, np.ones(len(y))]))


def train(found: DataFrame, examples: Sequence[tuple[bool, str, str, str]] = ()) -> CharacterNetwork | None:
    """A network from candidates (known, before, value, after) and further examples; None if there are not both kinds to learn from.

    Copies count once, so a text repeated in many documents neither crowds out the others nor fills the first fit.
    Where a first fit can't hold all candidates, weights and threshold are then learned from all of them, in parts.
    """
    head = F.substring("value", 1, VALUE)  # fitting has one row per candidate; scoring reads all of each
    found = found.select("known", "before", head.alias("value"), "after").distinct()
    sizes = dict(found.groupBy("known").count().collect())
    if not sizes or not examples and (len(sizes) < 2 or min(sizes.values()) < 10):
        return None
    draw = F.pmod(F.xxhash64("before", "value", "after"), F.lit(1_000_000))
    share = F.when(F.col("known"), min(1.0, SAMPLE / sizes.get(True, 1))).otherwise(min(1.0, SAMPLE / sizes.get(False, 1)))
    rows = found.where(draw < share * 1_000_000).collect()
    parts = _parts(found, sum(sizes.values())) if max(sizes.values()) > SAMPLE else None
    made_up, first = [], None
    if examples:
        # What no pattern covers may still be a secret: a first network, fitted on sure labels, says which to leave out.
        made_up = [Row(known=k, before=b, value=v[:VALUE], after=a) for k, b, v, a in examples]
        sure, unsure = made_up + [r for r in rows if r.known], [r for r in rows if not r.known]
        first = CharacterNetwork()
        first.fit(*_encoded(sure))
        if parts:
            _fit_parts(first, parts, *_encoded(made_up), None, sure=True)
        rows = sure + [r for r, c in zip(unsure, first.chance(_encoded(unsure)[0]) if unsure else ()) if c < 0.5]
    if len({r.known for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r.value, r.before, r.after, r.known))
    x, y = _encoded(rows)
    aside = np.array([_aside(r.value) for r in rows])
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        aside[:] = False
    network = CharacterNetwork()
    network.fit(x[~aside], y[~aside])
    network.calibrate(*(x[aside], y[aside]) if aside.any() else (x, y))
    if parts:
        x, y = _encoded(made_up) if made_up else (np.zeros((0, VALUE + 2 * AROUND), np.uint8), np.zeros(0))
        side = np.array([_aside(r.value) for r in made_up], bool)
        _fit_parts(network, parts, x[~side], y[~side], first)
        _calibrate_parts(network, parts, x[side], y[side], first)
    return network


def find_secrets(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every document with the places of its credentials.

    Returns row, doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the patterns' spans) and
    spans: kind:start:end in code points, by start, comma-joined, with ``learned`` ones
    that only the network found.  These never overlap the patterns' own.  Null texts are empty; repeated rows each
    get their result.
    """
    base = cut_lineage(with_text_columns(
        numbered(docs, key, "doc_id", "text"), ["row", "doc_id"],
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, base array<struct<start: bigint, kind: bigint, end: bigint>>, "
        "others array<struct<start: bigint, end: bigint, known: boolean, before: string, value: string, after: string>>", _scan))
    found = base.select("row", F.explode("others").alias("it")).select("row", "it.*")
    network = train(found, labelled_examples(EXAMPLES, AROUND))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, whole.schema.get_field_index("value"))):
            rows = [encode(**row) for row in batch.select(["before", "value", "after"]).to_pylist()]
            starts = np.cumsum([0, *map(len, rows[:-1])])
            chance = np.maximum.reduceat(network.chance(np.concatenate(rows)), starts)
            yield batch.select(["row", "start", "end"]).filter(pa.array(chance >= network.threshold))

    added = found.where("NOT known").drop("known").mapInArrow(judge, "row bigint, start bigint, end bigint").groupBy(
        F.col("row").alias("of")).agg(F.collect_list(F.struct("start", F.lit(3).cast("bigint").alias("kind"), "end")).alias("added"))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(base.schema["base"].dataType))))
    named = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), (s["kind"] + 1).cast("int")), s["start"], s["end"]))
    return base.drop("others").join(added, F.col("row") == F.col("of"), "left").select(
        "row", "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(named, ",").alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credentials."""
    return find_secrets(read_documents(spark, folder)).drop("row")
