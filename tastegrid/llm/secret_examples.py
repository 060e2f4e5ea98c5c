"""Made-up labelled findings for the secret scan: random keys and passwords, and what is easily taken for them.

Everything here is drawn from a seeded generator; no credential is real.
"""

from __future__ import annotations

import random
import string

LETTERS, LOWER, DIGITS = string.ascii_letters, string.ascii_lowercase, string.digits
SYLLABLES = ("ma", "lo", "ser", "ver", "in", "ter", "na", "tion", "al", "com", "pu", "re", "der", "ung", "ment", "ci")
LEADS = ("login ", "pwd ", "Bearer ", "key ", "credentials: ", "pass is ", "auth=", "sign in with ", "use ", "see ", "from ", "and ", "")


def _drawn(rng: random.Random, alphabet: str, least: int, most: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(least, most)))


def _word(rng: random.Random, least: int = 2, most: int = 4) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(least, most)))


def made_up_secret(rng: random.Random) -> str:
    """A random key or password: short, long, without digits, with signs, or behind a vendor's prefix."""
    return rng.choice((
        lambda: _drawn(rng, LETTERS + DIGITS, 10, 15), lambda: _drawn(rng, LETTERS + DIGITS, 16, 64), lambda: _drawn(rng, LETTERS, 12, 40),
        lambda: _drawn(rng, LETTERS + DIGITS + "+/", 20, 60) + "=", lambda: _drawn(rng, LETTERS + DIGITS + "-_", 16, 43),
        lambda: f"{_drawn(rng, LOWER, 2, 4)}_{_drawn(rng, LETTERS + DIGITS, 20, 40)}"))()


def lookalike(rng: random.Random) -> str:
    """A card, phone or account number, date, amount, address, path, version, compound word or program name."""
    number = lambda least, most: _drawn(rng, DIGITS, least, most)
    return rng.choice((
        lambda: number(8, 24), lambda: "-".join(number(4, 4) for _ in range(4)), lambda: f"{number(3, 3)}-{number(3, 4)}-{number(4, 4)}",
        lambda: f"20{number(2, 2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", lambda: f"{number(5, 9)}.{number(2, 3)}",
        lambda: f"{_word(rng)}{number(0, 3)}.{_word(rng)}.{rng.choice(('com', 'org', 'net'))}", lambda: f"/{_word(rng)}/{_word(rng)}/{_word(rng)}{number(0, 4)}.html",
        lambda: f"{_word(rng)}-{number(1, 2)}.{number(1, 2)}.{number(1, 2)}", lambda: _word(rng, 6, 9), lambda: f"{_word(rng)}-{_word(rng)}-{_word(rng)}",
        lambda: f"{_word(rng)}{_word(rng).title()}{_word(rng).title()}", lambda: f"{_word(rng, 3, 4)}{number(1, 4)}", lambda: ".".join(number(2, 3) for _ in range(4))))()


def labelled_examples(n: int, context: int, seed: int = 11) -> list[tuple[bool, str, str, str]]:
    """``n`` secrets and ``n`` lookalikes as (is a secret, text before, value, text after)."""
    rng, out = random.Random(seed), []
    for i in range(2 * n):
        before = f"{_word(rng)} {_word(rng)} {_word(rng)} {rng.choice(LEADS)}"[-context:]
        after = f"{rng.choice((' ', '. ', ', ', chr(10)))}{_word(rng)} {_word(rng)} {_word(rng)}"[:context]
        out.append((i % 2 == 0, before, made_up_secret(rng) if i % 2 == 0 else lookalike(rng), after))
    return out
