"""Credential patterns against plain matching, and the network by held-out findings.  All credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np

from tastegrid.llm import secret_scan
from tests.llm.corpus import SCHEMA, corpus, frame, sentence

PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def made_up(rng: random.Random) -> str:
    digits = "".join(rng.choices("0123456789abcdef", k=40))
    upper = "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))
    return rng.choice((f'token = "{digits}"', f"PassWord={digits[:18]}", f"AKIA{upper}", f"api_key: '{digits[:30]}'"))


def rows_with_secrets() -> list[tuple]:
    rng, rows = random.Random(6), corpus()
    for i in range(300):
        middle = made_up(rng) if i % 2 else rng.choice((f"mail{rng.randrange(99)}.example-host.com", str(rng.randrange(10 ** 15, 10 ** 16))))
        rows.append((3000 + i, f"{sentence(rng, 12)} {middle} é {sentence(rng, 9)}", None, None, None, None))
    odd = ["secret=token:abcdefgh", "password==abcdef", "token = abc", "xAKIAAKIA" + "B" * 15, "AKIA" + "C" * 15, "f" * 23 + " " + "a" * 24, "api_key=", "ſecret=abcdefgh"]
    return rows + [(4000 + i, t, None, None, None, None) for i, t in enumerate(odd)]


def test_pattern_spans(spark):
    rows, want = rows_with_secrets(), Counter()
    for r in rows:
        spans = []
        for kind, (name, pattern, group, least) in enumerate(PATTERNS):
            spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, r[1] or "", re.A) if len(m[group]) >= least]
        text = ",".join(f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        want[(r[0], *(sum(k == i for _, k, _ in spans) for i in range(3)), hashlib.sha256(text.encode()).hexdigest())] += 1
        want[text] += 1
    got = secret_scan.find_secrets(frame(spark, rows)).collect()
    found = Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got)
    found.update(",".join(s for s in r.spans.split(",") if not s.startswith("learned")) for r in got)
    assert found == want
    assert not any("learned" in r.spans for r in got if r.doc_id and 3000 <= r.doc_id < 3300)
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_finds_what_no_pattern_covers(spark):
    # Made-up keys and passwords without a telling name, beside card numbers, names and dates.
    rng, rows = random.Random(21), []
    alphabets = (string.ascii_letters + string.digits, string.ascii_letters)
    for i in range(600):
        planted = "".join(rng.choices(alphabets[i // 2 % 2], k=rng.randrange(12, 40))) if i % 2 else rng.choice(
            (str(rng.randrange(10 ** 15, 10 ** 16)), "-".join(str(rng.randrange(1000, 10000)) for _ in range(4)), "2024-05-17", "www.example-host.com"))
        rows.append((i, f"{sentence(rng, 12)} {planted} {sentence(rng, 9)}", None, None, None, None))
    found = {r.doc_id: "learned" in r.spans for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    assert sum(found[i] for i in range(1, 600, 2)) >= 270
    assert not any(found[i] for i in range(0, 600, 2))


def test_network_tells_keys_from_names():
    rng = random.Random(1)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(18, 90)))
    name = lambda: "-".join("".join(rng.choices(("ma", "lo", "ser", "ver", "in"), k=3)) for _ in range(3)) + str(rng.randrange(99))
    data = [(secret_scan.encode("some text ", key() if i % 2 else name(), " and more")[0], i % 2) for i in range(1200)]
    x, y = np.array([d for d, _ in data]), np.array([k for _, k in data], float)
    network = secret_scan.CharacterNetwork()
    network.fit(x[:800], y[:800])
    network.calibrate(x[800:1000], y[800:1000])
    found = network.chance(x[1000:]) >= network.threshold
    assert found[y[1000:] > 0].mean() > 0.93 and found[y[1000:] == 0].mean() < 0.03


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    # Made-up candidates: one finding stands in most documents, beside fifteen others.
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(True, "token = ", "0" * 32, " end")] * 3000 + [(True, "token = ", key(), " end") for _ in range(15)]
    rows += [(False, "see ", f"mail{i}.example-host.com", " for more") for i in range(40)]
    fitted = []
    monkeypatch.setattr(secret_scan, "SAMPLE", 20)
    monkeypatch.setattr(secret_scan.CharacterNetwork, "calibrate", lambda self, x, y: None)
    monkeypatch.setattr(secret_scan.CharacterNetwork, "fit", lambda self, x, y: fitted.append(y))
    assert secret_scan.train(spark.createDataFrame(rows, "known boolean, before string, value string, after string")) is not None
    assert 8 <= fitted[0].sum() <= 16


def test_threshold_keeps_recall_where_kinds_overlap():
    network, logits = secret_scan.CharacterNetwork(), np.r_[np.linspace(-3, 3, 100), np.linspace(-5, 1, 300)]
    network.forward = lambda x: (x[:, 0],)
    x, y = logits[:, None], np.r_[np.ones(100), np.zeros(300)]
    network.calibrate(x, y)
    passed = network.chance(x) >= network.threshold
    assert passed[y > 0].mean() >= secret_scan.RECALL
    assert network.precision == y[passed].mean()


def test_every_candidate_is_learned_from(spark, monkeypatch):
    # Made-up candidates, more than the first fit holds: hex findings beside host names.
    rng = random.Random(4)
    rows = [(True, "token = ", "".join(rng.choices("0123456789abcdef", k=32)), " end") for _ in range(400)]
    rows += [(False, "see ", f"mail{i}.example-host.com", " for more") for i in range(900)]
    monkeypatch.setattr(secret_scan, "SAMPLE", 30)
    counted, calibrate = [], secret_scan.CharacterNetwork.calibrate_counts
    monkeypatch.setattr(secret_scan.CharacterNetwork, "calibrate_counts", lambda self, logits, y, n: (counted.append((y * n).sum()), calibrate(self, logits, y, n)))
    network = secret_scan.train(spark.createDataFrame(rows, "known boolean, before string, value string, after string"))
    assert counted[-1] == sum(hashlib.md5(r[2].encode()).digest()[0] % 5 == 0 for r in rows if r[0])
    x = np.concatenate([secret_scan.encode(*r[1:]) for r in rows])
    passed = network.chance(x) >= network.threshold
    assert passed[:400].mean() > 0.95 and passed[400:].mean() < 0.02
