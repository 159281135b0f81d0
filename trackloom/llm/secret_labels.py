"""Bootstrap labelled findings to train the secret scanner on a corpus with no manually reviewed findings.

Real positives are the corpus matches of the two highest-precision rules. Real negatives come from source code known to
contain no credentials. Synthetic credentials in other formats, and benign strings that resemble them, are inserted
into passages from both sources. All synthetic values are randomly generated here and are not valid credentials.
"""

from __future__ import annotations

import re
import string
import sysconfig
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substr, xxhash64

from trackloom.llm.batches import iter_chunk_slices, sanitize_text
from trackloom.llm.secret_rules import (
    BASE_RULES,
    EXTENDED_RULES,
    Candidate,
    find_candidates,
)

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)
_FINDING_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["kind", "before", "value", "after"], pa.string())
    | {"is_secret": pa.bool_()}
)

_ALL_KINDS = [rule.kind for rule in EXTENDED_RULES]
_PASSAGE_CHARS = 200
_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Python standard library packages. They often mention logins, keys and tokens, but contain no credentials.
_BENIGN_PACKAGES = "asyncio concurrent ctypes email http importlib json logging multiprocessing unittest urllib xml"

# Common token prefixes, and the names that precede passwords, other secrets and benign values.
_TOKEN_PREFIXES = [
    "",
    "",
    "",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "eyJ",
    "npm_",
]
_PASSWORD_NAMES = "password passwd pwd pwd pass pass passphrase passcode".split()
_KEY_NAMES = "secret secret_key client_secret auth credential credentials access_key private_key key token".split()
_NAME_PREFIXES = (
    "admin app database db ftp mail proxy root service smtp user wifi".split()
)
_BENIGN_NAMES = (
    "commit sha256 md5 checksum etag revision id request_id order build version".split()
)
_BENIGN_SETTINGS = """key keys keyword keywords keyboard keynote hotkey turkey author authors authority authentication
    passage passed passengers passion passport compass bypass secretary tokenizer sort_key primary_key""".split()
_BENIGN_SUFFIXES = "field file format header length method mode name path policy prompt provider type url".split()
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{}: {}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "{} => '{}'",
    '{} := "{}"',
]
_PLACEHOLDER_TEMPLATES = [
    "${{{}}}",
    "<{}>",
    "{{{{{}}}}}",
    "${}",
    "os.environ[{}]",
    "config.get({})",
    "YOUR_{}_HERE",
    "%({})s",
]
_REFERENCE_TEMPLATES = [
    "{}",
    "{})",
    "self.{}",
    "args.{}",
    "settings.{})",
    "get_{}()",
    "options[{}]",
    "new_{}",
    "{}.strip()",
]
_CODE_TEMPLATES = ["{}", "{}", "_{}", "{}=", "{}(", "`{}`", '"{}",', "= {}", ": '{}'"]
_STATUS_VALUES = "required optional string hidden enabled disabled unchanged None): False) [REDACTED]".split()


def bootstrap_findings(
    docs: DataFrame,
    n_synthetic: int = 20_000,
    n_passages: int = 2_000,
    seed: int = 0,
    benign_texts: Sequence[str] | None = None,
) -> DataFrame:
    """Return labelled findings: all high-precision corpus matches, plus about ``n_synthetic`` synthetic examples.

    Synthetic values are inserted into a sample of corpus passages. Null and empty texts are skipped; if no text
    remains, a fixed word list is used as the passage.

    Args:
        benign_texts: A few megabytes of text that contains no secrets. Defaults to standard library source code.
    """
    texts = docs.filter("text != ''").select(sanitize_text())
    precise_rules = [rule for rule in BASE_RULES if rule.kind != "hex"]

    def extract_positives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                c
                for chunk in iter_chunk_slices(batch["text"])
                for c in find_candidates(batch["text"][chunk], precise_rules)
            ]
            yield _to_findings_batch(matches, [True] * len(matches))

    text_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(text_hash, greatest(length("text") - _PASSAGE_CHARS, lit(1))).cast("int")
        + 1
    )
    passages = texts.select(
        text_hash.alias("lot"), substr("text", start, lit(_PASSAGE_CHARS))
    )
    sample = [
        passage for _, passage in passages.distinct().orderBy("lot").take(n_passages)
    ]
    benign = _read_stdlib_sources() if benign_texts is None else benign_texts
    synthetic = _generate_synthetic_findings(
        sample or [" ".join(_BENIGN_SETTINGS)], benign, n_synthetic, Random(seed)
    )
    return texts.mapInArrow(extract_positives, FINDING_SCHEMA).union(
        docs.sparkSession.createDataFrame(synthetic)
    )


def _read_stdlib_sources() -> list[str]:
    stdlib_dir = Path(sysconfig.get_path("stdlib"))
    files = sorted(
        file
        for package in _BENIGN_PACKAGES.split()
        for file in (stdlib_dir / package).rglob("*.py")
    )
    return [file.read_text(encoding="utf-8") for file in files]


def _generate_synthetic_findings(
    passages: list[str], benign_texts: Sequence[str], n: int, rng: Random
) -> pa.Table:
    """Label the rule matches for synthetic values inserted into passages, and add benign text matches as negatives."""
    code = "\n".join(benign_texts) or " ".join(passages)
    vocabularies = [
        sorted(set(re.findall(r"\b[a-z]{2,12}\b", text)))
        for text in (" ".join(passages), code)
    ]
    generator = _PhraseGenerator(
        rng, [words or _BENIGN_SETTINGS for words in vocabularies]
    )
    texts, spans = [], []
    for i in range(n):
        start = rng.randint(0, len(code))
        passage = rng.choice(
            [rng.choice(passages), code[start : start + _PASSAGE_CHARS]]
        )
        insert_at = rng.randint(0, len(passage))
        before = rng.choice(
            [
                f"{passage[:insert_at]} ",
                f"{passage[:insert_at]} ",
                f"{passage[:insert_at]}\n",
                "",
            ]
        )
        phrase, secret, kinds = (
            generator.secret() if i % 2 else (generator.look_alike(), "", _ALL_KINDS)
        )
        texts.append(
            before
            + phrase
            + rng.choice([f" {passage[insert_at:]}", f"\n{passage[insert_at:]}", ""])
        )
        span_start = len(before) + phrase.index(secret)
        spans.append(
            dict.fromkeys(kinds, range(span_start, span_start + len(secret or phrase)))
        )
    candidates = find_candidates(pa.array(texts, pa.string()), EXTENDED_RULES)
    synthetic = [c for c in candidates if c.start in spans[c.row].get(c.kind, ())]
    benign = find_candidates(pa.array(benign_texts, pa.string()), EXTENDED_RULES)
    return pa.table(
        _to_findings_batch(
            synthetic + benign,
            [c.row % 2 == 1 for c in synthetic] + [False] * len(benign),
        )
    )


@dataclass(frozen=True)
class _PhraseGenerator:
    """Generates synthetic secret and benign phrases using words sampled from ``vocabularies``."""

    random: Random
    vocabularies: list[list[str]]

    def secret(self) -> tuple[str, str, list[str]]:
        """Generate a phrase, the secret it contains, and the rule kinds expected to detect it.

        Passwords are only identifiable from context, so they are limited to the rules that match that context.
        """
        choice = self.random.choice
        alphabet = choice(
            [
                _BASE62,
                f"{_BASE62}+/",
                f"{_BASE62}_-",
                string.ascii_uppercase + string.digits,
            ]
        )
        body = self._drawn(
            choice([alphabet, alphabet, alphabet.lower()]),
            20,
            choice([40] * 9 + [64] * 10 + [400]),
        )
        token = choice(_TOKEN_PREFIXES) + body + choice(["", "", "", "=", "=="])
        random_password = choice(
            [self._drawn(f"{_BASE62}!#$%&*", 8, 20), self._drawn(_HEX, 16, 40)]
        )
        human_password = self._chosen_by_hand()
        key = choice([token, random_password])
        return choice(
            [
                (token, token, _ALL_KINDS),
                (
                    choice(
                        [token, f"Authorization: {choice(['Bearer', 'Basic'])} {token}"]
                    ),
                    token,
                    _ALL_KINDS,
                ),
                (
                    self._assigned(self._name(_KEY_NAMES + _PASSWORD_NAMES), key),
                    key,
                    ["setting"],
                ),
                (
                    self._assigned(self._name(_PASSWORD_NAMES), human_password),
                    human_password,
                    ["setting"],
                ),
                (
                    self._assigned(self._name(_PASSWORD_NAMES), human_password),
                    human_password,
                    ["setting"],
                ),
                (
                    self._address(
                        password := choice(
                            [random_password, human_password, human_password]
                        )
                    ),
                    password,
                    ["login"],
                ),
            ]
        )

    def look_alike(self) -> str:
        choice = self.random.choice
        parts = self._words(3, 6)
        name = self._name(_PASSWORD_NAMES + _KEY_NAMES)
        extra = choice(
            [
                self._drawn(string.digits, 1, 8),
                self._drawn(string.digits, 1, 3),
                parts[0][:4].upper(),
            ]
        )
        shuffled = self.random.sample([*parts, extra], len(parts) + 1)
        placeholder = choice(
            [*_PLACEHOLDER_TEMPLATES, choice("*xX") * self.random.randint(6, 20)]
        ).format(name)
        benign_name = choice(
            [
                self._cased(choice(_BENIGN_SETTINGS)),
                self._joined(name, choice(_BENIGN_SUFFIXES)),
            ]
        )
        benign_value = self._cased(
            choice(["", "", "-", "_", "/"]).join(self._words(1, 2))
        )
        return choice(
            [
                self._cased(
                    str(uuid.UUID(int=self.random.getrandbits(128), version=4))
                ),
                choice(["", "", "-", "_"]).join(
                    self._drawn(string.digits, 4, 5) for _ in range(4)
                ),
                choice(_CODE_TEMPLATES).format(
                    self._cased(parts[0])
                    + "".join(map(str.title, parts[1 : choice([2, 3, 6])]))
                ),
                choice(_CODE_TEMPLATES).format(
                    self._cased(parts[0])
                    + "".join(w[0].upper() + w[1:] for w in shuffled[1:])
                ),
                choice(_CODE_TEMPLATES).format(
                    self._cased(
                        "".join(w + choice(["", "_", "_", "/", "-"]) for w in shuffled)
                    )
                ),
                choice(
                    [
                        self._cased(choice("-_/").join(shuffled)),
                        "".join(parts[:3]) + self._drawn(string.digits, 1, 3),
                    ]
                ),
                f"https://example.com/{'/'.join(shuffled)}",
                choice([*_ASSIGNMENT_TEMPLATES, "{} {}", "{} {}"]).format(
                    choice(_BENIGN_NAMES), self._drawn(_HEX, 16, 64)
                ),
                self._assigned(
                    name, choice([placeholder, placeholder, choice(_STATUS_VALUES)])
                ),
                choice(["{}={}", "{} = {}"]).format(
                    name,
                    choice(_REFERENCE_TEMPLATES).format(choice([name, "password"])),
                ),
                self._assigned(benign_name, benign_value),
                self._assigned(benign_name, benign_value),
                self._address(choice([placeholder, placeholder, "password"])),
            ]
        )

    def _chosen_by_hand(self) -> str:
        choice = self.random.choice
        words = choice(["", "", "", "-"]).join(
            map(choice([str, str, str.title]), self._words(1, choice([1, 2, 4])))
        )
        leetspeak = words.translate(
            str.maketrans("aeios", choice(["43105", "@3!0$", "a3i0s"]))
        )
        suffix = choice(
            [
                "",
                "",
                self._drawn(string.digits, 1, 4),
                self._drawn(f"{string.digits}!#$%&*", 1, 6),
            ]
        )
        return (
            choice([words] * 7 + [leetspeak] * 2 + [self._drawn(string.digits, 6, 9)])
            + suffix
        )

    def _address(self, password: str) -> str:
        scheme = self.random.choice(
            ["https", "postgres", "mysql", "redis", "ftp", "mongodb", "amqp"]
        )
        user, host = self._words(2, 2)
        return f"{scheme}://{self.random.choice([user, *_NAME_PREFIXES])}:{password}@{host}.example.com"

    def _assigned(self, name: str, value: str) -> str:
        return self.random.choice(_ASSIGNMENT_TEMPLATES).format(name, value)

    def _name(self, names: list[str]) -> str:
        name = self.random.choice(names)
        prefix = self.random.choice([*self._words(6, 6), *_NAME_PREFIXES])
        return self.random.choice([self._cased(name), self._joined(prefix, name)])

    def _joined(self, first: str, second: str) -> str:
        delimited = first + self.random.choice("___.-") + second
        return self.random.choice(
            [
                delimited,
                delimited,
                delimited.upper(),
                first + second.title(),
                self._cased(first + second),
            ]
        )

    def _words(self, min_count: int, max_count: int) -> list[str]:
        return self.random.choices(
            self.random.choice(self.vocabularies),
            k=self.random.randint(min_count, max_count),
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def _cased(self, word: str) -> str:
        return self.random.choice([word, word, word.upper(), word.title()])


def _to_findings_batch(
    candidates: list[Candidate], labels: list[bool]
) -> pa.RecordBatch:
    rows = [
        dict(zip(_FINDING_ARROW_SCHEMA.names, (c.kind, *c.in_context, label)))
        for c, label in zip(candidates, labels)
    ]
    return pa.RecordBatch.from_pylist(rows, _FINDING_ARROW_SCHEMA)
