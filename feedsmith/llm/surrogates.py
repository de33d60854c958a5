"""Replaces personal data in texts by made-up data of the same kind.

Every entity gets one surrogate, derived from a secret key, wherever it
occurs: the same address, number or name stays recognisable as the same, and
different ones stay different.  A surrogate keeps the form of what it stands
for: digits for digits and letters for letters, separators, case, valid check
digits and IP octets; for names also script and gender.

Number-like surrogates come from a keyed one-to-one map on all strings of
their form.  Check digits and names can still meet by chance, so all distinct
entities of the corpus are compared, and whichever shares its surrogate with
another entity, or got that of a real one, draws again.

Names are found after a title, and from there wherever else the same text has
them with a capital.  A given name has one gender in the whole corpus, the one
that most titles tell.  Not detected are names that no title introduces in the
same text, a given name where titles introduce the family name only, names in
small letters or with an ending added, and names in scripts without capitals.
Words that are also names ("Young") are replaced in texts that use them so."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import releasing_memory, stored

#: Titles that introduce a name, and the gender they tell.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Herrn": "m", "Frau": "f", "Monsieur": "m", "Madame": "f",
    "Mme": "f", "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Dr": "n", "Prof": "n", "г-н": "m", "г-жа": "f",
}
#: Consonants and vowels that names are built from, with endings by gender.
SYLLABLES = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": "n", "f": "a", "n": "s"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": "н", "f": "а", "n": "й"}),
}
EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
#: A pattern's group, if it has one, is what gets replaced.
NUMBERS = [
    ("secret", re.compile(r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"']*\d)([\w@$!%*#?+/.=-]{5,}\w)")),
    ("secret", re.compile(r"(?<![A-Za-z0-9])A[KS]IA([A-Z0-9]{16})(?![A-Za-z0-9])")),
    ("ip", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)")),
    ("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{32,}(?![A-Za-z0-9])")),
    ("card", re.compile(r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)")),
    ("social", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    # Grouped in pairs, the first group or two apart.
    ("phone", re.compile(
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d{1,4}(?:[ .-]\d{3})?(?:[ .-]\d{2}){2,5}|0\d(?:[ .-]\d{2}){4}"
        r"|0\d{2,4}[ .-]\d{2,3}(?:[ .-]\d{2}){2,3})(?!\w)"
    )),
    ("phone", re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{8,15}(?!\w)")),
]
HEXADECIMAL = re.compile(r"[0-9a-f]+")
LETTERS = re.compile(r"[^\W\d_]+")
ANY_DIGIT = re.compile(r"\d")
NAME = re.compile(r"(?<!\w)(" + "|".join(sorted(TITLES, key=len, reverse=True)) + r")\.? ((?:[^\W\d_a-zа-яà-ÿ][^\W\d_]+(?:[ -](?=[^\W\d_a-zа-яà-ÿ]))?){1,3})")


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and normal form of the entities in ``text``; none
    overlap."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if ANY_DIGIT.search(text):
        rest = text
        for kind, pattern in NUMBERS:
            for m in pattern.finditer(rest):
                part = m.lastindex or 0
                found.append((m.start(part), m.end(part), kind, m[part] if kind in ("ip", "secret") else re.sub(r"[^A-Z0-9]", "", m[part])))
            # What one pattern has found is closed to the next ones.
            rest = pattern.sub(lambda m: "\n" * len(m[0]), rest)
    if any(f"{title} " in text or f"{title}. " in text for title in TITLES):
        names: dict[str, dict[str, str]] = {}
        for m in NAME.finditer(text):
            words = list(LETTERS.finditer(m[2]))
            for i, w in enumerate(words):
                script = "cyrillic" if "Ѐ" <= w[0][0] <= "ӿ" else "latin"
                part = "family-n" if i == len(words) - 1 else f"given-{TITLES[m[1]]}"
                found.append((m.start(2) + w.start(), m.start(2) + w.end(), f"{part}-{script}", w[0].lower()))
                names.setdefault(w[0].lower(), {}).setdefault(part.split("-")[0], f"{part}-{script}")
        if names:
            introduced = {x[0] for x in found}
            again = [(w, w[0].lower()) for w in LETTERS.finditer(text) if w[0][0].isupper() and w[0].lower() in names]
            for (w, name), after in zip(again, [*(x[0] for x in again[1:]), None]):
                if w.start() not in introduced:
                    # A word that is both is a given name before another name.
                    kinds, leads = names[name], after is not None and text[w.end() : after.start()] in (" ", "-")
                    found.append((w.start(), w.end(), kinds.get("given" if leads else "family") or next(iter(kinds.values())), name))
    out: list = []
    for x in sorted(found, key=lambda x: (x[0], -x[1])):
        if not out or x[0] >= out[-1][1]:
            out.append(x)
    return out


def _random(key: str, *about) -> int:
    return int.from_bytes(hashlib.blake2b(repr(about).encode(), key=key.encode()[:64], digest_size=32).digest(), "big")


def _shuffled(value: int, a: int, b: int, key: str, about: tuple) -> int:
    """``value`` under a one-to-one map of ``range(a * b)``."""
    left, right = divmod(value, b)
    for step in range(6):
        left = (left + _random(key, about, step, right)) % a
        right = (right + _random(key, about, step, "right", left)) % b
    return left * b + right


def _same_form(text: str, key: str, about: tuple) -> str:
    """A string with digits and letters where ``text`` has them, hexadecimal
    for hexadecimal; one-to-one among strings of one form."""
    hexadecimal = about[0] == "secret" and HEXADECIMAL.fullmatch(text)
    sets = ["0123456789abcdef" if hexadecimal else "0123456789" if c.isdigit() and c.isascii() else "abcdefghijklmnopqrstuvwxyz" if "a" <= c <= "z"
            else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if "A" <= c <= "Z" else c for c in text]
    value, sizes = 0, [1, 1]
    for i, (c, letters) in enumerate(zip(text, sets)):
        value = value * len(letters) + letters.index(c)
        sizes[2 * i >= len(text)] *= len(letters)
    form = "".join(letters[0] for letters in sets)
    value, out = _shuffled(value, *sizes, key, (*about, form)), []
    for letters in reversed(sets):
        value, i = divmod(value, len(letters))
        out.append(letters[i])
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def surrogate(kind: str, entity: str, key: str, attempt: int = 0) -> str:
    """The stand-in for ``entity`` (in its normal form)."""
    about = (kind, attempt)
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, entity.split("."))), "big")
        return ".".join(map(str, _shuffled(value, 1 << 16, 1 << 16, key, about).to_bytes(4, "big")))
    if kind == "email":
        name, _, host = entity.partition("@")
        labels = host.rsplit(".", 1)
        return f"{_same_form(name, key, (*about, host))}@{_same_form(labels[0], key, ('host', 0))}.{labels[1]}"
    if kind == "card" and int(entity[-1]) == _luhn(entity[:-1]):
        body = _same_form(entity[:-1], key, about)
        return body + str(_luhn(body))
    if kind == "iban":
        body = entity[:2] + "00" + _same_form(entity[4:], key, about)
        number = int("".join(str(int(c, 36)) for c in body[4:] + body[:4]))
        return f"{body[:2]}{98 - number % 97:02d}{body[4:]}"
    if kind.startswith(("given", "family")):
        _, gender, script = kind.split("-")
        consonants, vowels, endings = SYLLABLES[script]
        seed, out = _random(key, about, entity), ""
        for _ in range(2 + attempt // 2 + seed % 2):
            seed, c = divmod(seed >> 1, len(consonants))
            seed, v = divmod(seed, len(vowels))
            out += consonants[c] + vowels[v]
        return out + endings[gender] if gender != "f" else out[:-1] + endings["f"]
    return _same_form(entity, key, about)


def _laid_over(mention: str, kind: str, replacement: str) -> str:
    """``replacement`` with the separators and case of ``mention``."""
    if kind.startswith(("given", "family")):
        return replacement.upper() if mention.isupper() and len(mention) > 1 else replacement.capitalize()
    if kind == "email":
        return replacement.upper() if mention.isupper() else replacement
    if kind in ("ip", "secret"):
        return replacement
    rest = iter(replacement)
    return "".join(next(rest) if c.isalnum() else c for c in mention)


def replace_entities(text: str, key: str, draws: dict[str, str]) -> tuple[str, int]:
    """``text`` with surrogates, and how many entities were replaced.
    ``draws``: the kind and attempt to draw with, by kind and entity, where
    they are not the entity's own kind and 0."""
    out, at, found = [], 0, find_entities(text)
    for start, end, kind, entity in found:
        drawn, attempt = draws.get(f"{kind} {entity}", f"{kind} 0").split(" ")
        new = surrogate(drawn, entity, key, int(attempt))
        out += [text[at:start], _laid_over(text[start:end], kind, new)]
        at = end
    return "".join(out) + text[at:], len(found)


def _collisions(entities: DataFrame, key: str) -> DataFrame | None:
    """Entities that need another draw than the first, with its number."""
    @F.pandas_udf("string")
    def drawn(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, e, key, int(a)) for k, e, a in zip(kind, entity, attempt)])

    group = F.split("kind", "-")[0]
    current, changed = entities.withColumn("attempt", F.lit(0)), False
    while True:
        current = stored(current.withColumn("new", drawn("kind", "entity", "attempt")), "surrogates")
        real = entities.select(group.alias("g"), F.col("entity").alias("new")).distinct().withColumn("real", F.lit(True))
        first = current.groupBy(group.alias("g"), "new").agg(F.min(F.struct("kind", "entity")).alias("first"), F.count("*").alias("n"))
        clash = first.join(real, ["g", "new"], "left").where("n > 1 OR real")
        judged = current.withColumn("g", group).join(clash, ["g", "new"], "left").withColumn(
            "again", F.coalesce(F.col("real") | (F.struct("kind", "entity") != F.col("first")), F.col("real"), F.lit(False))
        )
        if judged.where("again").isEmpty():
            return current.where("attempt > 0") if changed else None
        changed = True
        current = judged.select("kind", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _with_one_gender(mentions: DataFrame) -> DataFrame:
    """Distinct kinds and entities, with the kind to draw (``drawn``): that of
    the gender that most texts tell for a given name."""
    entities = mentions.groupBy("kind", "entity").agg(F.count("*").alias("n"))
    is_given, script = F.col("kind").startswith("given-"), F.split("kind", "-")[2].alias("script")
    votes = [F.sum(F.when(F.col("kind").startswith(f"given-{g}"), F.col("n")).otherwise(0)).alias(g) for g in "mf"]
    gender = F.when(F.col("f") > F.col("m"), "f").when(F.col("m") > 0, "m").otherwise("n")
    given = entities.where(is_given).select("kind", "entity", "n", script)
    settled = given.groupBy("entity", "script").agg(*votes).select("entity", "script", F.concat_ws("-", F.lit("given"), gender, "script").alias("drawn"))
    return entities.where(~is_given).select("kind", "entity", F.col("kind").alias("drawn")).unionByName(
        given.join(settled, ["entity", "script"]).select("kind", "entity", "drawn")
    )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and ``n_replaced``, the number
    of entities replaced.

    A NULL text stays NULL with 0 replacements.  Repeated rows get equal
    results; an input column ``n_replaced`` is replaced.  Whoever has ``key``
    can compute the surrogate of a given entity, so keep it secret."""
    @F.pandas_udf("array<struct<kind string, entity string>>")
    def entities_of(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "entity": e} for k, e in {x[2:] for x in find_entities(t or "")}] for t in texts])

    @F.pandas_udf("text string, n long")
    @releasing_memory
    def replaced(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, draws in batches:
            rows = [(None, 0) if t is None else replace_entities(t, key, dict(d) if d is not None else {}) for t, d in zip(texts, draws)]
            yield pd.DataFrame(rows, columns=["text", "n"])

    mentions = stored(
        docs.select(F.md5(F.col(text_col).cast("binary")).alias("text_key"), F.explode(entities_of(text_col)).alias("e")).select("text_key", "e.*"),
        "mentions",
    )
    entities = stored(_with_one_gender(mentions), "entities")
    redrawn = _collisions(entities.select(F.col("drawn").alias("kind"), "entity").distinct(), key)
    changed = entities.withColumn("attempt", F.lit(0))
    if redrawn is not None:
        changed = entities.join(redrawn.select(F.col("kind").alias("drawn"), "entity", "attempt"), ["drawn", "entity"], "left")
    changed = changed.where("attempt > 0 OR drawn <> kind").select(
        "kind", "entity", F.concat_ws(" ", "drawn", F.coalesce("attempt", F.lit(0)).cast("string")).alias("draw")
    )
    rows = docs.select(F.struct("*").alias("row"))
    if changed.isEmpty():
        rows = rows.withColumn("draws", F.lit(None).cast("map<string,string>"))
    else:
        by_text = (
            mentions.distinct().join(changed, ["kind", "entity"]).groupBy("text_key")
            .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "entity"), "draw"))).alias("draws"))
        )
        rows = rows.withColumn("text_key", F.md5(F.col("row")[text_col].cast("binary"))).join(by_text, "text_key", "left")
    done = rows.withColumn("done", replaced(F.col("row")[text_col], "draws"))
    columns = [F.col("done.text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "n_replaced"]
    return done.select(*columns, F.col("done.n").alias("n_replaced"))
