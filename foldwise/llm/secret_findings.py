"""Synthetic training data for the secret classifier, for users who have no labelled findings of their own yet.

Values are generated deterministically from hashes to mimic real credentials and common false positives, and each
is paired with the context in which it typically appears.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.secret_patterns import DICTIONARY, MESSAGE_WORDS

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_PUNCTUATION = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
_SHORT_WORDS = tuple(word for word in DICTIONARY if len(word) <= 4)

_KEY_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "access_token",
    "auth",
    "secret_access_key",
)
_LOOKUP_NAMES = (
    "key",
    "sort_keys",
    "keyword",
    "tokens",
    "token_type",
    "tokenizer",
    "author",
    "passed",
    "cache_key",
)
_PASSWORD_NAMES = ("password", "passwd", "db_password", "pwd", "passphrase")
_NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "request_id",
    "uuid",
    "etag",
    "revision",
    "image",
    "value",
)
_QUOTED_ASSIGNMENTS = (
    '%s = "',
    '"%s": "',
    "%s = '",
    '%s="',
    '%s: "',
    '%s := "',
    "'%s' => '",
    "<%s>",
    '--%s "',
    '%s = b"',
)
_UNQUOTED_ASSIGNMENTS = ("%s=", "%s: ", "%s = ")
_ASSIGNMENTS = (
    *_QUOTED_ASSIGNMENTS,
    *_UNQUOTED_ASSIGNMENTS,
    *_UNQUOTED_ASSIGNMENTS,
    "--%s ",
)
_LOGIN_PREFIXES = (
    "postgres://admin:",
    "redis://:",
    "curl -u admin:",
    "mysql -u root -p",
    "identified by '",
    "my password is ",
)
_PLACEHOLDER_TEMPLATES = (
    "${%s}",
    "{{ %s }}",
    "$(%s)",
    "<%s>",
    "%%(%s)s",
    "{%s}",
    "#{%s}",
    "%s:{}",
    "%s=%%s",
)
_PROSE = (
    "",
    "see the notes on ",
    "and so it was ",
    "\n",
    "der die und ",
    "de la le ",
    "export ",
    "    ",
    "for this. ",
)
_SUFFIXES = (
    "",
    "\n",
    '" and then',
    '"\n',
    "';\n",
    " of the ",
    '",',
    ". It is ",
    '"!! ',
    " | ",
    "</",
    "@",
)
_CODE_SUFFIXES = ("(", "()", "(x)", "\n", ",\n", ", ", ")", ");", " if ", " = ")
_PATHS = (
    "",
    "web",
    "crawl/17",
    "src/client.py",
    "config/prod.yml",
    ".env",
    "docs/setup.md",
    "tests/test_api.py",
)
_SAMPLE_PATHS = (
    "docs/setup.md",
    "tests/test_api.py",
    "examples/demo.js",
    "spec/fixtures/user.json",
)
_SYLLABLES = (
    "ung",
    "keit",
    "tion",
    "ment",
    "sch",
    "ver",
    "eau",
    "ado",
    "ing",
    "th",
    "er",
    "que",
    "lich",
    "an",
    "es",
)
_SOUNDS = tuple(
    onset + vowel + coda
    for onset in "bcdfhlmnprstv"
    for vowel in "aeiou"
    for coda in ("", *"lnrst")
)


def _random_int(salt: str, upper_bound: int, *extra_cols: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "id", *extra_cols), F.lit(upper_bound)).cast(
        "int"
    )


def _random_choice(
    salt: str, choices: Sequence[str | Column], *extra_cols: Column
) -> Column:
    return F.elt(_random_int(salt, len(choices), *extra_cols) + 1, *map(F.lit, choices))


def _random_string(
    symbols: Sequence[str], min_symbols: int, max_symbols: int, separator: str = ""
) -> Column:
    """Build a string of ``min_symbols`` to ``max_symbols`` random symbols, joined by ``separator``."""
    choices = F.split(F.lit(" ".join(symbols)), " ")
    positions = F.sequence(
        F.lit(1), min_symbols + _random_int("length", max_symbols - min_symbols + 1)
    )
    return F.array_join(
        F.transform(
            positions, lambda pos: choices[_random_int("symbol", len(symbols), pos)]
        ),
        separator,
    )


def _random_assignment(
    names: Sequence[str], templates: Sequence[str] = _ASSIGNMENTS
) -> Column:
    return F.printf(
        _random_choice("assignment", templates), _random_choice("name", names)
    )


def _random_identifier(separators: Sequence[str], min_words: int = 1) -> Column:
    """Build a code-style identifier from a few dictionary words or pseudowords, occasionally with a number."""
    vocabulary, syllables = (
        F.split(F.lit(" ".join(words)), " ") for words in (DICTIONARY, _SOUNDS)
    )

    def random_word(pos: Column) -> Column:
        pseudoword = F.concat(
            *(
                syllables[_random_int(salt, len(_SOUNDS), pos)]
                for salt in ("first sound", "second sound")
            )
        )
        stem = _random_choice(
            "stem",
            [
                vocabulary[_random_int("word", len(DICTIONARY), pos)],
                pseudoword,
                pseudoword,
            ],
            pos,
        )
        return F.concat(
            stem,
            _random_choice(
                "suffix", ["2", "64", " 0", " to", " id", " x", *[""] * 24], pos
            ),
        )

    phrase = F.array_join(
        F.transform(
            F.sequence(F.lit(1), min_words + _random_int("words", 4)), random_word
        ),
        " ",
    )
    return F.replace(
        _random_choice("capitals", [phrase, phrase, F.initcap(phrase)]),
        F.lit(" "),
        _random_choice("joint", separators),
    )


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 9000
) -> DataFrame:
    """Generate findings with ``candidate``, its ``before`` and ``after`` context, ``path`` and ``is_secret``."""
    digest = _random_choice(
        "digest", [_random_string(_HEX, size, size) for size in (32, 40, 64)]
    )
    uuid = F.regexp_replace(
        _random_string(_HEX, 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    mixed_case_token = _random_choice(
        "mixed",
        [
            _random_string(_ALPHANUMERIC, 16, 64),
            _random_string(_ALPHANUMERIC + "+/", 40, 88),
        ],
    )
    opaque_token = _random_choice(
        "opaque",
        [
            digest,
            digest,
            uuid,
            mixed_case_token,
            mixed_case_token,
            _random_string(ascii_lowercase + digits, 20, 40),
        ],
    )
    issuer_prefixes = (
        "ghp_",
        "glpat-",
        "sk_live_",
        "sk-",
        "xoxb-",
        "AIza",
        "npm_",
        "eyJ",
    )
    issuer_token = F.concat(
        _random_choice("prefix", issuer_prefixes), _random_string(_ALPHANUMERIC, 20, 90)
    )
    access_key = F.concat(
        F.lit("AKIA"), _random_string(ascii_uppercase + digits, 16, 16)
    )
    private_key = F.concat(
        F.lit("-----BEGIN PRIVATE KEY-----\n"),
        _random_string(_ALPHANUMERIC + "+/", 40, 400),
    )
    word_password = F.concat(
        F.initcap(_random_string(DICTIONARY + _SYLLABLES, 2, 3)),
        _random_string(digits + "!#", 2, 4),
    )
    password = _random_choice(
        "password", [_random_string(_ALPHANUMERIC + "!#%*", 8, 20), word_password]
    )
    pseudoword = _random_choice(
        "capitals",
        [
            _random_string(_SOUNDS, 2, 5),
            _random_string(_SOUNDS, 2, 3),
            F.initcap(_random_string(_SOUNDS, 2, 3)),
        ],
    )
    memorable_password = F.concat(
        pseudoword,
        _random_choice(
            "tail", [_random_string(digits, 1, 4), _random_string(digits + "!#@", 2, 5)]
        ),
    )
    phrase = _random_choice(
        "phrase",
        [
            _random_string(DICTIONARY, 2, 6, " "),
            _random_string(_SHORT_WORDS, 3, 6, " "),
        ],
    )
    phrase = _random_choice("capitals", [phrase, phrase, F.initcap(phrase)])
    joined_words = F.replace(
        phrase, F.lit(" "), _random_choice("between", ("_", "-", "", "/", "."))
    )
    dummy_values = (
        "xxxxxxxxxxxxxxxx",
        "********",
        "${API_TOKEN}",
        "changeme",
        "0" * 32,
        "[SECRET]",
    )
    placeholder = _random_choice(
        "placeholder",
        [joined_words, joined_words, _random_choice("blank", dummy_values)],
    )
    versioned_name = F.concat(joined_words, F.lit("-"), _random_string(digits, 1, 8))
    no_prefix = F.lit("")
    path = _random_choice("path", _PATHS)
    sample_path = _random_choice("path", _SAMPLE_PATHS)
    key_prefix = _random_choice(
        "keys",
        [_random_assignment(_KEY_NAMES)] * 3
        + ["Authorization: Bearer ", "my secret key is "],
    )
    password_prefix = _random_choice(
        "passwords",
        [_random_assignment(_PASSWORD_NAMES)] * 3
        + [_random_choice("login", _LOGIN_PREFIXES)],
    )
    sample_key_prefix = _random_assignment(
        [
            f"{marker}_{name}"
            for marker in ("fake", "dummy", "example")
            for name in _KEY_NAMES
        ]
    )
    lookup_names = _LOOKUP_NAMES + _KEY_NAMES
    credential_names = _KEY_NAMES + _PASSWORD_NAMES
    expression_templates = (
        "%s",
        "%s",
        "%s",
        "_%s",
        "self.%s",
        "%s[0]",
        "%s[",
        "[%s]",
        "{%s}",
        "%s}",
        "%s:",
        "List[%s]",
        "$%s",
    )
    expression = F.printf(
        _random_choice("form", expression_templates),
        _random_identifier(("_", "_", ".", "")),
    )
    function_call = F.concat(
        _random_identifier(("_", ".")), F.lit("("), _random_string(DICTIONARY, 1, 1)
    )
    code_prefix = _random_assignment(
        lookup_names + _PASSWORD_NAMES,
        (*_UNQUOTED_ASSIGNMENTS, *_UNQUOTED_ASSIGNMENTS, "--%s "),
    )
    quoted_password_prefix = _random_assignment(_PASSWORD_NAMES, _QUOTED_ASSIGNMENTS)
    signing_key_prefix = _random_assignment(("secret", "secret_key", "api_key"))
    generated_password = _random_string(_ALPHANUMERIC * 2 + _PUNCTUATION, 8, 32)
    passphrase = F.concat(
        _random_identifier((" ", " ", "-"), 3),
        _random_choice("tail", ["", "", "!", _random_string(digits, 1, 4)]),
    )
    sentence = _random_string(MESSAGE_WORDS * 5 + DICTIONARY, 2, 9, " ")
    end_punctuation = _random_choice("stop", ("", "", ".", ":", "?", "!"))
    message = F.concat(
        _random_choice("capitals", [sentence, F.initcap(sentence)]), end_punctuation
    )
    markup = F.concat(
        _random_string(_PUNCTUATION, 1, 3),
        _random_string(DICTIONARY + _SOUNDS, 0, 2),
        _random_string(_PUNCTUATION[::-1], 1, 4),
    )
    scenarios = [
        (True, opaque_token, key_prefix, path),
        (True, digest, key_prefix, path),
        (True, _random_string(_ALPHANUMERIC + "-_/+", 16, 44), key_prefix, path),
        (True, issuer_token, _random_choice("where", [key_prefix, no_prefix]), path),
        (
            True,
            _random_choice("kind of key", [access_key, private_key]),
            _random_choice("where", [key_prefix, no_prefix]),
            path,
        ),
        (True, password, password_prefix, path),
        (True, memorable_password, password_prefix, path),
        (
            True,
            pseudoword,
            _random_choice(
                "where",
                [quoted_password_prefix, quoted_password_prefix, "mysql://app:"],
            ),
            path,
        ),
        (
            True,
            generated_password,
            _random_choice(
                "where", [password_prefix, password_prefix, signing_key_prefix]
            ),
            path,
        ),
        (
            True,
            F.concat(
                memorable_password,
                _random_string(_PUNCTUATION, 1, 1),
                _random_string(_ALPHANUMERIC, 0, 8),
            ),
            password_prefix,
            path,
        ),
        (True, passphrase, quoted_password_prefix, path),
        (
            False,
            opaque_token,
            _random_choice(
                "where", [_random_assignment(_NON_SECRET_NAMES), "commit ", "base64,"]
            ),
            path,
        ),
        (
            False,
            _random_choice("plain", [digest, uuid, versioned_name]),
            no_prefix,
            path,
        ),
        (
            False,
            _random_choice(
                "number",
                [
                    _random_string(digits, 16, 24),
                    F.concat(_random_string(_SYLLABLES, 6, 12), "id"),
                ],
            ),
            no_prefix,
            path,
        ),
        (
            False,
            placeholder,
            _random_choice("where", [key_prefix, password_prefix]),
            path,
        ),
        (False, opaque_token, sample_key_prefix, sample_path),
        (
            False,
            _random_identifier(("_", "-", ".", "/", "")),
            _random_assignment(lookup_names, _QUOTED_ASSIGNMENTS),
            path,
        ),
        (
            False,
            _random_choice("other", [passphrase, markup, memorable_password]),
            _random_assignment(_LOOKUP_NAMES, _QUOTED_ASSIGNMENTS),
            path,
        ),
        (
            False,
            _random_choice("other", [message, message, markup]),
            _random_assignment(lookup_names, _QUOTED_ASSIGNMENTS),
            path,
        ),
        (False, message, quoted_password_prefix, path),
        (
            False,
            F.printf(
                _random_choice("form", _PLACEHOLDER_TEMPLATES),
                _random_identifier(("_", ".", " ")),
            ),
            _random_assignment(credential_names),
            path,
        ),
        (
            False,
            _random_choice(
                "other", [expression, expression, expression, function_call]
            ),
            code_prefix,
            path,
        ),
        (False, expression, code_prefix, path, _random_choice("after", _CODE_SUFFIXES)),
    ]
    field_names = ("is_secret", "candidate", "before", "path", "after")
    finding = F.when(F.lit(False), None)
    for index, scenario in enumerate(scenarios):
        fields = (
            F.lit(value).alias(name)
            for value, name in zip(
                (*scenario, _random_choice("after", _SUFFIXES)), field_names
            )
        )
        finding = finding.when(F.col("id") % len(scenarios) == index, F.struct(*fields))
    findings = spark.range(n_findings, numPartitions=1).select(
        "id", F.inline(F.array(finding))
    )

    def randomly_uppercase(text: Column) -> Column:
        return F.when(_random_int("case", 6) == 0, F.upper(text)).otherwise(text)

    return findings.select(
        randomly_uppercase(F.col("candidate")).alias("candidate"),
        randomly_uppercase(F.concat(_random_choice("prose", _PROSE), "before")).alias(
            "before"
        ),
        "after",
        "path",
        "is_secret",
    )
