"""Document operators against plain Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentlens.llm import languages, licences, near_duplicates, packing, pieces, quality, secrets, substrings
from rentlens.llm.tokens import ByteTokenizer, split_before_space, tokenizer_file
from rentlens.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented word salad: copies, near copies, shared passages, and odd texts."""
    chance = random.Random(5)
    salad = [" ".join(chance.choice(("le", "ra", "Tom", "sil", "no", "va")) + str(chance.randrange(90)) for _ in range(n)) for n in (60, 80, 200, 30, 45)]
    passage = " ".join(f"same{k}" for k in range(25))
    near = [salad[1].replace(salad[1].split()[k], f"new{k}", 1) for k in (3, 20, 41)]
    cut = [f"{salad[3]} {passage} {salad[4]}", f"{passage}\n\n{salad[0]}", f"{salad[4]}\t{passage}"]
    odd = [None, "", " ", "\n \t", "one", "One", "one two", "日本語 é x  y", "▁a  ▁b\n\n c", "z " * 3000, "a\0b  c", "end <|endoftext|> <|endoftext|>\n next<|endoftext|>"]
    return [*salad, salad[0], salad[0].upper(), *near, *cut, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "site/a", "clash") for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[2], (None, "no id here", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}
    return runs or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, empty, size):
    texts = _texts()
    sets = [_shingles(text, size) for text in texts]
    group = list(range(len(texts)))
    for _ in group:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(docs, size=size).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
        else:
            k = row["doc_id"]
            assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[k]), group[k], group[k] == k)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_remove_repeats(docs, empty):
    first, want = {}, {}
    for k, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), k) < k:
                gone[at : at + 13] = [True] * 13
        want[k] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = substrings.remove_repeats(docs)
    assert found.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    for row in found.where("doc_id is not null").collect():
        assert (row["n_words"], row["n_removed"], WORD.findall(row["text"] or "")) == want[row["doc_id"]]
        if not row["n_removed"]:
            assert row["text"] == _texts()[row["doc_id"]]
    assert sum(x[1] for x in want.values()) > 100
    assert substrings.remove_repeats(empty).count() == 0


def test_cutting_words_takes_little_memory():
    text = "some words, " * 200_000
    words = split_words(pa.array([text, None, "", text]))
    gone = np.arange(len(words.starts)) % 2 == 1
    tracemalloc.start()
    left = substrings._without(words, gone)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert left.to_pylist() == ["some " * 200_000, "", "", "some " * 200_000]
    assert peak < 10 * len(words.data)


def test_counting_kinds_of_characters_takes_little_memory():
    data = np.frombuffer(b"Some words, 12 + 3. " * 100_000, np.uint8)
    tracemalloc.start()
    found = quality._count_kinds(data, np.array([0, 20]), np.array([20, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [[1, 99_999], [3, 3 * 99_999], [1, 99_999]]
    assert peak < 10 * len(data)


def test_known_words_take_little_memory():
    encoder = ByteTokenizer(tokenizer_file("byte_bpe_50k.json"))
    tracemalloc.start()
    for k in range(0, 600_000, 1000):
        encoder.encode([" ".join(f"w{i}" for i in range(k, k + 1000))])
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 60e6


def test_packing_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=256).collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        documents.setdefault(row["doc_id"], []).append((row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
        assert len(row["ids"]) == 4 * row["length"]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    for k, text in enumerate(_texts()):
        if k != 2:  # its row is there twice
            ids = [i for _, part in sorted(documents[k]) for i in part]
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_splitting_keeps_the_text():
    chance = random.Random(1)
    for _ in range(2000):
        text = "".join(chance.choice(" \n\tab'.1 \x1cé") for _ in range(chance.randrange(20)))
        assert "".join(split_before_space(text)) == text


def test_pieces_equal_the_library(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for row in pieces.encode_documents(docs, model).where("doc_id is not null").collect():
        ids = [*library.encode(_texts()[row["doc_id"]] or ""), library.eos_id()]
        assert (row["n_tokens"], row["ids"], row["decoded"]) == (len(ids), " ".join(map(str, ids)), library.decode(ids))
    assert pieces.encode_documents(empty, model).count() == 0


def test_secrets(spark, empty):
    # Made-up credentials, for the test only.
    chance = random.Random(9)
    keys = ["".join(chance.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz23456789") for _ in range(32)) for _ in range(300)]
    samples = spark.createDataFrame([(k, True) for k in keys[1:]] + [(w, False) for w in ("configuration_value", "read_only_replica", "maximum-retries", "connection_timeout") * 60], "token string, random boolean")
    model = secrets.fit_random_model(samples)
    texts = [
        "é password = 'abcdefghijkl' and token=short", "AKIAABCDEFGHIJKLMN AKIASHORT", "x deadbeefdeadbeef y deadbeef", None, "", "API_KEY: \"0123456789abcdef0\"",
        f"use {keys[0]} here", "the connection_timeout_configuration_value is long", "token=secret=abc token: secret: abcdefghijklmno",
    ]
    assign = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = secrets.find_secrets(docs, model)
    for row in found.withColumn("masked", secrets.mask_secrets(F.col("text"), F.col("secrets"))).collect():
        text = row["text"] or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        spans = [tuple(x) for x in row["secrets"]]
        assert [x for x in spans if x[1] < 3] == sorted(want)
        assert [text[a:b] for a, kind, b in spans if kind == 3] == ([keys[0]] if row["doc_id"] == 6 else [])
        assert row["masked"] == row["text"] if not spans else all(text[a:b] not in row["masked"] for a, _, b in spans)
    # A made-up access token, whose leading number alone fits a fixed pattern.
    token = f"1234567890123456789-{keys[0]}{keys[1][:8]}"
    row = secrets.find_secrets(spark.createDataFrame([(f"see {token} there",)], "text string"), model).withColumn("masked", secrets.mask_secrets(F.col("text"), F.col("secrets"))).first()
    assert (4, 3, 4 + len(token)) in [tuple(x) for x in row["secrets"]] and row["masked"] == "see [secret] there"
    assert secrets.find_secrets(empty, secrets.fit_random_model(secrets.labelled_samples(empty))).count() == 0


def test_very_long_tokens_and_words(spark):
    """Made-up blobs without a break: the work must grow with their length, not its square."""
    chance = random.Random(3)
    blob = "".join(chance.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=200_000))
    lines = "\n".join(f"{'é' * (k % 3)} {blob[40 * k : 40 * k + 40]}" for k in range(3000))
    table = spark.createDataFrame([(1, blob, "x"), (2, lines, "x")], "doc_id long, text string, hex string")
    samples = spark.createDataFrame([(blob[k : k + 40], True) for k in range(0, 40_000, 40)] + [("ordinary_identifier", False)] * 500, "token string, random boolean")
    found = secrets.find_secrets(table, secrets.fit_random_model(samples)).orderBy("doc_id").collect()
    assert [tuple(x) for x in found[0]["secrets"]] == [(0, 3, len(blob))] and found[0]["hex"] == "x"
    spans = {(a, b) for a, _, b in found[1]["secrets"]}
    assert len(spans) > 1000 and spans <= {m.span() for m in re.finditer("[A-Za-z0-9]{20,}", lines)}
    model = tokenizer_file("piece_bpe_32k.model")
    ids = SentencePieceProcessor(model_file=model).encode(blob)
    assert pieces.encode_documents(table.where("doc_id = 1"), model).first()["ids"].split(" ")[:-1] == [str(i) for i in ids]


def test_licences(spark, empty):
    texts = [
        "Released under the MIT License.\nWords follow.", "All rights reserved. Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at. You may not use this file except in compliance with the License.", "license to sing", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [row["licences"] for row in licences.scan_licences(docs).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["Apache-2.0", "all-rights-reserved"], [], [], [], []]
    assert licences.scan_licences(empty).count() == 0
    assert all(re.search(licences.CUES, f"{sentence} ") for sentence in licences.SENTENCES.values())


GNU = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""


@pytest.mark.parametrize(("text", "names"), [
    (GNU.format("General Public License"), ["GPL-3.0"]),
    (GNU.format("Lesser General Public License"), ["LGPL-3.0"]),
    (GNU.format("Affero General Public License"), ["AGPL-3.0"]),
    ('# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.', ["Apache-2.0"]),
    ("# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n#\n#  http://www.apache.org/licenses/", ["Apache-2.0"]),
    ("This work is licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("This file is released under the MIT License", ["MIT"]),
    ("It is not released under the MIT License", []),
    ("// SPDX-License-Identifier: EPL-2.0", ["EPL-2.0"]),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that", ["ISC"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Students are subject to MIT policies.", []),
    ("Trade is subject to the GPL of the port.", []),
    ("License: MIT", ["MIT"]),
    ("This project uses the MIT license.", ["MIT"]),
    ("Some words before\nLicensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal", ["MIT"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + "\n3. Neither the name of the copyright holder nor the names of its contributors may be used.", ["BSD-3-Clause"]),
])
def test_standard_licence_headers(spark, text, names):
    assert licences.scan_licences(spark.createDataFrame([(text,)], "text string")).first()["licences"] == names


def test_full_licence_texts(spark):
    folder = "/usr/share/common-licenses"
    full = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    there = [name for name in full if os.path.exists(f"{folder}/{name}")]
    if not there:
        pytest.skip("this system has no licence texts")
    rows = []
    for name in there:
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            rows.append((name, file.read()))
    for row in licences.scan_licences(spark.createDataFrame(rows, "name string, text string")).collect():
        assert full[row["name"]] in row["licences"], row["name"]


def test_languages_on_held_out_texts(spark, sf_mid, empty):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.learn_languages(docs.where(~held_out))
    found = languages.predict_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in languages.predict_languages(odd, model).collect()} == {("und", 0.0)}
    assert languages.learn_languages(empty.withColumn("lang", F.lit("x"))).names == []


def test_quality_on_held_out_labels(spark, sf_mid, docs, empty):
    table, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.learn_quality(table.where("doc_id % 2 = 0"), labels)
    judged = quality.judge_quality(table, model).where("doc_id % 2 = 1").join(labels, "doc_id")
    assert judged.agg(F.avg(((F.col("p_good") > 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.93
    assert quality.judge_quality(docs, model).where("p_good between 0 and 1").count() == docs.count()
    none = quality.learn_quality(empty, labels)
    assert quality.judge_quality(empty, none).count() == 0


def test_toxic_documents_on_held_out_labels(spark, data_root):
    table, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = quality.learn_quality(table.where("doc_id % 2 = 0"), labels, label="toxic")
    judged = quality.judge_quality(table, model).where("doc_id % 2 = 1").join(labels, "doc_id")
    shares = {r["toxic"]: r["found"] for r in judged.groupBy("toxic").agg(F.avg((F.col("p_good") > 0.5).cast("int")).alias("found")).collect()}
    assert shares[1] > 0.5 and shares[0] < 0.01, shares


def test_digest_of_kept_words(spark, sf_small):
    from rentlens.llm import jobs

    row = jobs.remove_repeated_passages(spark, sf_small).where("n_removed = 0").first()
    text = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).where(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()


def test_near_duplicates_of_long_texts(spark):
    """Long texts have many hashes with equal first bits; links at the threshold must survive these."""
    words = [f"w{i}" for i in range(30_000)]
    # 27,000 of 30,000 words in common: 81.8% of the union; 26,400 of them: 78.6%.
    close = words[:27_000] + [f"x{i}" for i in range(3_000)]
    apart = words[:26_400] + [f"y{i}" for i in range(3_600)]
    rows = [(1, " ".join(words)), (2, " ".join(close)), (3, " ".join(apart))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}


def test_near_duplicates_within_a_family_of_pages(spark):
    """Pages of one template are 0.78 alike and meet in large buckets; the few closer pairs among them must be found."""
    template = [f"t{i}" for i in range(175)]
    pages = [template + [f"p{k}x{i}" for i in range(25)] for k in range(1000)]
    for k in range(0, 1000, 25):  # 178 of 222 words in common: 80.2%
        pages[k + 7] = pages[k][:178] + [f"q{k}x{i}" for i in range(22)]
    rows = [(k, " ".join(words)) for k, words in enumerate(pages)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k - 7 if k % 25 == 7 else k for k in range(1000)}
