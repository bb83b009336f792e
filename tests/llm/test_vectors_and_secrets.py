"""Near-duplicate vectors against all pairs, and the secret scan on made-up findings."""

import hashlib

import numpy as np

from sigmaflow.llm import secret_scan, vector_duplicates


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(30, 8))
    rows = [(k, (centres[k % 30] + r.normal(scale=0.07, size=8)).tolist(), k % 3) for k in range(400)]
    rows += [(500 + k, rows[0][1], 0) for k in range(5)]  # copies
    odd = [(600, None, 0), (601, [], 0), (602, [0.0] * 8, 0), (603, [1.0, None] * 4, 0), (604, [float("nan")] * 8, 0),
           (605, rows[0][1], None), (606, [1.0, 2.0], 0), (607, [2.0, 4.0], 0)]
    table = spark.createDataFrame([(*x, 1, 1) for x in rows + odd], "vec_id long, embedding array<double>, label int, a int, unit int")
    got = {x.vec_id: x for x in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    ids, labels = np.array([x[0] for x in rows]), np.array([x[2] for x in rows])
    unit = np.array([x[1] for x in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    least = ids.copy()
    for _ in ids:
        least = np.where(near, least, 10**9).min(axis=1)
    assert [got[i].n_links for i in ids] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in ids] == least.tolist()
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in range(600, 606))
    assert (got[606].n_links, got[607].component_id) == (1, 606)


def test_forest_tells_keys_from_digests(spark):
    # All keys here are made up: digests of small numbers.
    sha = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    key = lambda k: (f'text before token = "{sha(k)}" and after', sha(k), 1)
    commit = lambda k: (f"text before commit {sha(k)} and after", sha(k), 0)
    labelled = spark.createDataFrame([(key if k % 2 else commit)(k) for k in range(200)] + [(None, None, None)],
                                     "text string, finding string, is_secret int")
    forest = secret_scan.train_forest(labelled, trees=10)
    two = f'token = "{sha(901)}", commit {sha(902)}; token = "{sha(903)}"'
    docs = spark.createDataFrame([(1, two, 0), (2, None, 0), (3, "", 0), (4, "no key " * 20_000, 0)],
                                 "doc_id long, text string, length int")
    got = secret_scan.scan_secrets(docs, forest).orderBy("start").collect()
    assert [(x.doc_id, two[x.start: x.start + x.length]) for x in got] == [(1, sha(901)), (1, sha(903))]
    assert got[0].preview == sha(901)[:4]


def test_values_of_secret_names_are_candidates(spark):
    # All keys and passwords here are made up.
    texts = {"password=aB3dE5gH7jK9mN1pQ3": "aB3dE5gH7jK9mN1pQ3", "API_KEY=04db04db04db04db04db": "04db04db04db04db04db",
             'é password = "hunter2secret9"': "hunter2secret9", "DB_PASSWORD: 'letters'": "letters",
             "pwd=p@ss!w0rd, user=x": "p@ss!w0rd", "my_production_token_2024_b=abc!d": "abc!d",
             "Authorization: Bearer abc.def": "abc.def", "x aGVsbG8gd29ybGQgMTIz== y": "aGVsbG8gd29ybGQgMTIz==",
             "id_of_the_row_0001=04db04db04db04db": "04db04db04db04db", "author: somebody": None, "no value": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(x.doc_id, x.finding): x for x in secret_scan.with_features(secret_scan.find_candidates(docs, ["doc_id"])).collect()}
    for k, (text, finding) in enumerate(texts.items()):
        if finding is None:
            assert not any(i == k for i, _ in got)
        else:
            assert text[got[k, finding].start:].startswith(finding)
            assert got[k, finding].secret_words == (k not in (7, 8))
            assert got[k, finding].assigned or k in (6, 7)


def test_nothing_to_learn_from_gives_no_findings(spark):
    made_up = 'text token = "04db04db04db04db04db"'
    docs = spark.createDataFrame([(1, made_up), (1, made_up), (2, None)], "doc_id long, text string")
    for rows in ([], [(made_up, "04db04db04db04db04db", 1)]):
        forest = secret_scan.train_forest(spark.createDataFrame(rows, "text string, finding string, is_secret int"))
        assert forest is None and secret_scan.scan_secrets(docs, forest).count() == 0
