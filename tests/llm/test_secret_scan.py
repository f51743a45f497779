"""Random keys in every encoding among ordinary long words.  All keys are made up for the test."""

import random
import re
import string
import uuid

from adlytics.llm.jobs import secret_spans
from adlytics.llm.secret_scan import ASSIGN, KINDS, find_secrets

LENGTHS = [24, 32, 40, 64]
KEYS = 100


def test_random_keys_of_one_letter_case_are_found(spark):
    rng = random.Random(3)
    keys = {(name, n): ["".join(rng.choices(letters + string.digits, k=n)) for _ in range(KEYS)]
            for name, letters in [("lower", string.ascii_lowercase), ("upper", string.ascii_uppercase)]
            for n in LENGTHS}
    keys["uuid", 36] = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(KEYS)]
    rows = [(f"{name} {n}", key) for (name, n), found in keys.items() for key in found]
    words = " ".join(("internationalisationsbestrebungen" * 2)[:n] for n in LENGTHS for _ in range(20))
    rows += [("words", words)] * 100 + [("date", "2020-01-02-10-11-12-2020-01-02")]
    df = spark.createDataFrame(rows, "doc_id string, text string").repartition(8)
    found = dict.fromkeys((kind for kind, _ in rows), 0)
    for r in find_secrets(df).collect():
        found[r.doc_id] += len(r.secrets)
        assert all(KINDS[s.kind] == "random" and s.start == 0 for s in r.secrets)
    assert found.pop("words") == found.pop("date") == 0
    # About one in twenty looks ordered by chance.
    assert min(found.values()) >= 0.85 * KEYS, found


def test_known_forms_equal_a_plain_search(spark):
    """Also in texts with more matches than are gathered together."""
    rng = random.Random(9)
    pieces = ['password = "', "API-KEY: ", "apikey:", "Token=", "AKIA", "AKIA" + "Q7" * 6, "0af3" * 8, "é ",
              "😀", " ", "\n", "x_1", "abcdefgh", "0af3" * 9 + "g", "=", "secret='"]
    texts = ["".join(rng.choices(pieces, k=n)) for n in [*range(60), 900, 4000]]
    kinds = [(0, ASSIGN, lambda m: len(m[2]) >= 8), (1, r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
             (2, r"[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_secrets(df).collect():
        want = sorted((m.start(), kind, m.end()) for kind, pattern, keep in kinds
                      for m in re.finditer(pattern, texts[r.doc_id]) if keep(m))
        assert [tuple(s) for s in r.secrets if KINDS[s.kind] != "random"] == want


def test_matches_are_counted_by_kind(spark, tmp_path):
    hexadecimal, access = "0af3" * 8, "AKIA" + "Q7" * 6
    rows = [(1, f'token = "{hexadecimal}"', (1, 0, 1)), (2, access, (0, 1, 0)), (3, None, (0, 0, 0)),
            (4, f"{hexadecimal} {access} {hexadecimal} {access} {access}", (0, 3, 2))]
    df = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex)
             for r in secret_spans(spark, str(tmp_path)).collect()}
    assert found == {doc_id: counts for doc_id, _, counts in rows}
