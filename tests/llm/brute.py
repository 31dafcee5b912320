"""Plain single-process versions of the operators, written for clarity, to compare with."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict

import xxhash

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    counts = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(char in "#*$%&|<>" for char in text),
            len(lines) - len(set(lines)), len(covered))


def simhash(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(one >> bit & 1 for one in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int = 2) -> dict[int, int]:
    """The smallest id reachable over links of at most ``distance`` bits."""
    by_print = defaultdict(list)
    for key, value in prints.items():
        by_print[value].append(key)
    values, root = list(by_print), {value: value for value in by_print}

    def find(value: int) -> int:
        while root[value] != value:
            value = root[value]
        return value

    for k, one in enumerate(values):
        for other in values[:k]:
            if (one ^ other).bit_count() <= distance:
                root[find(one)] = find(other)
    least = defaultdict(lambda: float("inf"))
    for value, keys in by_print.items():
        least[find(value)] = min(least[find(value)], *keys)
    return {key: least[find(value)] for key, value in prints.items()}


def without_repeated_lines(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """n_lines, n_dropped and the SHA-256 of what is left."""
    def key(line: str) -> str:
        line = line.strip(" \t\n\x0b\f\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    first = {}
    holders = defaultdict(set)
    for doc in sorted(texts):
        for line in (texts[doc] or "").split("\n"):
            first.setdefault(key(line), doc)
            holders[key(line)].add(doc)
    result = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 10 or len(holders[key(line)]) < 2 or first[key(line)] == doc]
        result[doc] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return result


def similar_groups(texts: dict[int, str | None], length: int = 4, percent: int = 80) -> dict[int, tuple[int, int]]:
    """The size of each text's shingle set and the smallest id reachable over links."""
    sets = {}
    for key, text in texts.items():
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[key] = {tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    group = {key: key for key in texts}
    for one, own in sets.items():
        for other in sets:
            if own and other < one and 100 * len(own & sets[other]) >= percent * len(own | sets[other]):
                low, high = sorted((group[one], group[other]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (len(sets[key]), group[key]) for key in texts}


def best_passage(text: str | None, item: str | None, length: int = 5) -> float:
    """The highest similarity of any item-sized window of the text, shingles counted with repeats."""
    def runs(value: str | None) -> list[tuple[str, ...]]:
        words = re.findall("[^\\x00-/:-@\\[-`{-\\x7f]+", (value or "").lower())
        return [tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1))] if words else []

    theirs, own = Counter(runs(item)), runs(text)
    size, best = theirs.total(), 0.0
    for start in range(len(own) if size else 0):
        window = Counter(own[start:start + size])
        best = max(best, (window & theirs).total() / (window | theirs).total())
    return best


def near_words(words: list[str]) -> set[tuple[str, str]]:
    """All ordered pairs one insertion, deletion or replacement apart."""
    def near(one: str, other: str) -> bool:
        if len(one) > len(other):
            one, other = other, one
        if len(one) == len(other):
            return sum(a != b for a, b in zip(one, other)) == 1
        return any(one == other[:k] + other[k + 1:] for k in range(len(other))) if len(other) == len(one) + 1 else False

    return {(one, other) for one in words for other in words if near(one, other)}


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, by trying all in order of (cost, letters)."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, row, last = heapq.heappop(queue)
        if row == len(roles) and last in ("", "a"):
            return cost, letters
        if (row, last) in done:
            continue
        done.add((row, last))
        spoken = [role for role in after[last] if role != "s"]
        for role in spoken:
            heapq.heappush(queue, (cost + 3, letters + "I", row, role))
        if row < len(roles):
            heapq.heappush(queue, (cost + 4, letters + "D", row + 1, last))
            if faults[row] not in "bd":
                cut = 3 * (faults[row] == "t")
                if roles[row] in after[last]:
                    heapq.heappush(queue, (cost + cut, letters + "K", row + 1, roles[row]))
                for role in spoken:
                    heapq.heappush(queue, (cost + cut + 3, letters + "R", row + 1, role))
