"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string
import time

import pytest
import regex
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from foldwise.llm import jobs
from foldwise.llm.secret_findings import generate_synthetic_findings
from foldwise.llm.secret_patterns import (
    COVERAGE_FEATURES,
    SECRET_FORMATS,
    RATE_FEATURES,
    INDICATOR_FEATURES,
)
from foldwise.llm.secret_scan import (
    MASK,
    CONTEXT_CHARS,
    features,
    scan_secrets,
    train_secret_classifier,
)
from foldwise.session import small_frame
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import documents, prose, read_table_rows, with_clashing_columns

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = "q7Zr2LmX9vTb4KcW8nHs1JdY6fGp3RaE5uNo"
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_classifier(generate_synthetic_findings(spark))


def collect_masked_texts(docs, forest):
    return [
        text
        for _, text in collect_sorted_tuples(
            scan_secrets(docs, forest, "source"), "doc_id", "text"
        )
    ]


def test_classifier_is_accurate_on_held_out_findings(spark, forest):
    holdout_df = generate_synthetic_findings(spark, 11000).offset(9000)
    features_df = holdout_df.select(
        "is_secret",
        features(*map(F.col, ("candidate", "before", "after", "path"))).alias("x"),
    )
    assert (
        features_df.selectExpr(f"avg(int(({forest.sql} >= 0.5) = is_secret))").first()[
            0
        ]
        > 0.98
    )


def test_masks_secrets_and_preserves_similar_non_secrets(spark, forest):
    secrets = [
        ('so then token = "{}" and on', HEX_TOKEN),
        ('TOKEN = "{}"!!', HEX_TOKEN.upper()),
        ("export SERVICE_API_KEY={}\n", ALPHANUMERIC_TOKEN),
        ("found {} lying about", "ghp_" + ALPHANUMERIC_TOKEN),
        ("{} was in the log", "AKIA" + ALPHANUMERIC_TOKEN[:16].upper()),
        ("{{'password': '{}'}}", "x9!Tq#4vLz"),
        ("mysql://app:{}@db.example.org/shop", "Vq83nZ2pLw"),
        ('password = "{}"\n', "purplestaple"),
        ("DB_PASSWORD={}\n", "Liverpool99"),
        ("Authorization: Bearer {}", ALPHANUMERIC_TOKEN),
        ("mysql --auth-token={} -p", ALPHANUMERIC_TOKEN),
        ("Authorization: Basic {}\n", ALPHANUMERIC_TOKEN[:22] + "=="),
        (
            "a key:\n{}\nafter",
            f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_TOKEN}\n{ALPHANUMERIC_TOKEN}==\n-----END RSA PRIVATE KEY-----",
        ),
    ]
    non_secrets = [
        f"fixed in commit {HEX_TOKEN}.",
        f'sha1 = "{HEX_TOKEN}"',
        "order 4111222233334444 came as 123e4567-e89b-12d3-a456-426614174000",
        'api_key = "your_api_key_here"',
        "password = settings.database_password",
        "token: xxxxxxxxxxxxxxxxxxxx",
        "Donaudampfschifffahrtsgesellschaft and release-manager-build-2024",
        f'token = "{MASK}"',
        "- name: DB_PASSWORD\n  valueFrom:\n    secretKeyRef:\n",
        "| password | string | required |",
        "mkdir -p build/output2 && ssh -p 222222 host",
    ]
    docs = documents(
        spark, [template.format(secret) for template, secret in secrets] + non_secrets
    )
    assert (
        collect_masked_texts(docs, forest)
        == [template.format(MASK) for template, _ in secrets] + non_secrets
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Exchange",
        get_executed_plan(scan_secrets(docs.coalesce(1), forest)),
    )


def test_fully_masks_passwords_in_every_format(spark, forest):
    quoted_templates = [
        *(
            'password = "{}"',
            "DB_PASSWORD='{}'\n",
            'password := "{}"',
            "'password' => '{}',",
            'password    = "{}"',
        ),
        *(
            'password: str = "{}"',
            'config["password"] = "{}"',
            'password = """{}"""',
            "const password = `{}`;",
        ),
        *(
            '{{\\"password\\": \\"{}\\"}}',
            '<add key="Password" value="{}"/>',
            'login --password "{}" --verbose',
        ),
        *(
            "define('DB_PASSWORD', '{}');",
            'client.setPassword("{}");',
            "CREATE USER jo IDENTIFIED BY '{}';",
        ),
        *(
            'get(url, auth=("jo", "{}"))',
            'password:\n  "{}"\n',
            "$pw = '{}';",
            "define('DB_PASS', '{}');",
        ),
        *(
            "<password>{}</password>",
            "<db:Password>\n  {}\n</db:Password>",
            "<password><![CDATA[{}]]></password>",
        ),
        *(
            'char password[] = "{}";',
            'char password[32] = "{}";',
            '{{"name": "DB_PASSWORD", "value": "{}"}}',
        ),
        *(
            'x = process.env.DB_PASSWORD || "{}";',
            'x = getenv("DB_PASSWORD") or "{}"',
            "x = $env['password'] ?? '{}'",
        ),
        *(
            "<name>db.password</name>\n  <value>{}</value>",
            '- name: DB_PASSWORD\r\n  value: "{}"',
        ),
    ]
    unquoted_templates = [
        *(
            "DB_PASSWORD={}\n",
            "  password: {}",
            "login --password {} --verbose",
            "redis://:{}@host:6379",
        ),
        *(
            "Server=db;Pwd={};Database=shop",
            "/login?password={}&next=home",
            "curl -u jo:{} host",
            "my password is {}",
        ),
        *(
            "- name: DB_PASSWORD\n  value: {}\n",
            "docker login -u jo -p {} host",
            "requirepass {}\n",
        ),
        *(
            "**Password:** {}",
            "**Password**: {}",
            "| password | {} |",
            "mysql -u jo -p{} shop",
            "sshpass -p {} ssh",
        ),
    ]
    passwords = [
        "Tr0ub4dor&3xK9qLm",
        "x9;Kq2#mZ8vLp",
        "aB3(kq9)Zx7mW",
        "hG7kq2Zx9m",
        "p@ss,W0rd>77",
    ]
    cases = [
        (template, value)
        for template in quoted_templates + unquoted_templates
        for value in passwords
    ]
    cases += [
        (template, "correct horse battery staple") for template in quoted_templates
    ]
    cases += [('password = "{}"', r"ab\"Cd9\\x7Q"), ("password: '{}'", "it''s4Me2Know")]
    cases += [("PASSWORD={}", "k9;user=Zx(7)")]
    docs = documents(spark, [template.format(value) for template, value in cases])
    assert [
        (case, text)
        for case, text in zip(cases, collect_masked_texts(docs, forest))
        if text != case[0].format(MASK)
    ] == []


def test_fully_masks_random_passwords(spark, forest):
    rng, alphabet = (
        random.Random(0),
        string.ascii_letters + string.digits + "!#$%&'()*+,-./:;<=>?@[]^_`{|}~",
    )
    texts = [
        f'db_password = "{"".join(rng.choices(alphabet, k=rng.randint(10, 40)))}"'
        for _ in range(1000)
    ]
    assert (
        collect_masked_texts(documents(spark, texts), forest).count(
            f'db_password = "{MASK}"'
        )
        >= 995
    )


def votes(forest, feature_values):
    return (
        sum(tree.predict(Vectors.dense(feature_values)) for tree in forest.model.trees)
        / forest.model.getNumTrees
    )


def test_forest_sql_matches_model_tree_votes(spark, forest):
    holdout_df = generate_synthetic_findings(spark, 9100).offset(9000)
    features_df = holdout_df.select(
        features(*map(F.col, ("candidate", "after", "before", "path"))).alias("x")
    )
    rows = features_df.selectExpr("x", f"{forest.sql} AS score").collect()
    assert len({row.score for row in rows}) > 5
    assert [row.score for row in rows] == [votes(forest, row.x) for row in rows]


def reference_scan_secrets(text, path, forest):
    """Scan the text sequentially, searching for each secret format separately."""

    def compile_pattern(pattern):
        return regex.compile(pattern.replace(r"\z", r"\Z"), regex.ASCII)

    matchers = [
        compile_pattern(f"(?:(?<![a-z])|(?![a-z]))(?:{prefix})({value})")
        for prefix, value in SECRET_FORMATS.values()
    ]
    spans = [(0, 0)]
    while matches := [
        match for matcher in matchers if (match := matcher.search(text, spans[-1][1]))
    ]:
        spans.append(min(matches, key=lambda match: match.start()).span(1))
    masked_text, findings = "", []
    for (prev_start, prev_end), (start, end), (next_start, _) in zip(
        spans, spans[1:], [*spans[2:], (len(text), 0)]
    ):
        value, before = (
            text[start:end],
            re.sub(r"[ \t]+", " ", text[prev_start:start])[-CONTEXT_CHARS:].lower(),
        )
        fields = {
            "candidate": value,
            "before": before,
            "after": text[end:next_start][:CONTEXT_CHARS].lower(),
            "path": path,
        }
        feature_values = [
            len(value),
            *(
                len(compile_pattern(pattern).findall(value)) / len(value)
                for pattern in RATE_FEATURES.values()
            ),
            *(
                1 - len(compile_pattern(pattern).sub("", value)) / len(value)
                for pattern in COVERAGE_FEATURES.values()
            ),
            *(
                bool(compile_pattern(pattern).search(fields[field]))
                for field, pattern in INDICATOR_FEATURES.values()
            ),
        ]
        score = votes(forest, feature_values)
        findings.append((start, len(value), score, score >= 0.5))
        masked_text += text[prev_end:start] + (MASK if score >= 0.5 else value)
    return (
        masked_text + text[spans[-1][1] :],
        sum(finding[3] for finding in findings),
        findings,
    )


def test_job_matches_reference_scanner(spark, tiny_dir, tmp_path, forest):
    lines = [
        f"commit {HEX_TOKEN} token={HEX_TOKEN}",
        "<pwd>x9;Kq2 mZ8</pwd> key = f(x)",
        'password: "Enter your password"',
    ]
    texts = [row["text"] for row in read_table_rows(tiny_dir, "documents")]
    texts += [f"{line}\n{text} {line}" for line, text in zip(lines, texts)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *reference_scan_secrets(text, "web", forest))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(jobs.masked_secrets(spark, str(tmp_path))) == expected


def test_scans_repeated_partial_matches_in_linear_time(spark, forest):
    prefixes = [
        "://a:",
        "<key ",
        "<key>",
        "-",
        " ",
        "password ",
        "mysql ",
        "a.",
        "<key><![CDATA[",
        "PASS",
        "\n",
    ]
    start = time.monotonic()
    assert len(
        collect_masked_texts(
            documents(spark, [prefix * (40_000 // len(prefix)) for prefix in prefixes]),
            forest,
        )
    ) == len(prefixes)
    assert time.monotonic() - start < 60


def test_preserves_code_that_only_mentions_keys_and_tokens(spark, forest):
    lines = [
        "key = os.path.normcase(filename)",
        "user, password = userinfo.partition(':')",
        "def merge(tokens: List[Union[str, int]]):",
        "fetch(use_auth_token=options.auth, sort_keys=sort_keys)",
        "key = layer2.weights[0]\n",
        "token_type = 'bare-quoted-string'",
        'zone(key="America/New_York")',
        "tokenizer = WordSplitter(vocabulary)",
        "words = ['pass', 'raise', 'pwd', 'quit', 'password', 'label']",
        'class Token:\n    """One unit of source."""',
        'password = getpass("Password: ")',
        '"password": "Please enter your password"',
        'password: "{{ vault_password }}"',
        "usage: login --password PASSWORD --key-file path/to/file",
        "<key>BundleDisplayName</key> <author>Jo Doe</author>",
    ]
    assert (
        collect_masked_texts(
            documents(spark, lines, sources=["src/main.py"] * len(lines)), forest
        )
        == lines
    )


def test_masks_only_secret_tokens_in_corpus(spark, small_dir, forest):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    expected = [re.sub(r'(?i)(?<=token = ")[0-9a-f]{40}', MASK, text) for text in texts]
    assert collect_masked_texts(documents(spark, texts), forest) == expected != texts


def test_classifier_learns_from_reviewed_findings(spark):
    labeled_rows = [
        (HEX_TOKEN, "token=", "", path, path == "src/a.py")
        for path in ("src/a.py", "tests/a.py")
    ] * 30
    findings = small_frame(
        spark,
        [
            *labeled_rows,
            (None, None, None, None, True),
            (HEX_TOKEN, None, None, None, None),
        ],
        FINDINGS_SCHEMA,
    )
    docs = documents(
        spark, [f"token={HEX_TOKEN}"] * 2, sources=["src/b.py", "tests/b.py"]
    )
    assert collect_masked_texts(
        docs, train_secret_classifier(findings, feature_share=1.0)
    ) == [f"token={MASK}", f"token={HEX_TOKEN}"]
    with pytest.raises(ValueError, match="both"):
        train_secret_classifier(findings.where("is_secret"))


def test_handles_edge_case_rows(spark, forest):
    line = f"é🙂 commit {HEX_TOKEN} token={HEX_TOKEN}\n"
    texts = [None, "", line, line, prose(0, 200_000) + line * 500, "a" * 300_000]
    docs = with_clashing_columns(
        documents(spark, texts, ids=[None] * 6, sources=[None] * 6)
    )
    result = scan_secrets(docs, forest, "source")
    assert result.columns == [*docs.columns, "n_secrets"]
    for text, row in zip(texts, result.collect()):
        n_lines = (text or "").count(line)
        assert row.text == (
            text and text.replace(f"token={HEX_TOKEN}", f"token={MASK}")
        )
        assert (row.n_secrets, row.x, row.found) == (n_lines, "mine", "mine")
        actual = [
            (text[finding.start : finding.start + finding.length], finding.is_secret)
            for finding in row.findings
        ]
        assert actual == [(HEX_TOKEN, False), (HEX_TOKEN, True)] * n_lines
    assert scan_secrets(docs.limit(0), forest).collect() == []
