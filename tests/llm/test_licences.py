import pytest

from tickflow.llm.licences import find_licences, fit_licences


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_licences(spark.read.parquet(f"{small}/documents.parquet"))


def test_names_families_and_leaves_other_text(spark, model):
    # Documents made up for the test.
    texts = {
        1: "Some words.\nLicensed under the Apache License, Version 2.0.\nMore.", 2: "Released under the MIT License.", 3: "Licensed under CC BY-NC 4.0.",
        4: "This work is licensed under the GNU General Public License, version 3.", 5: "He asked for permission to leave and got a fishing licence.",
        6: None, 7: "", 8: "nothing here", 9: "filler " * 20000 + "\nRedistribution and use in source and binary forms are permitted",
        10: "/* A file.\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation\nfiles, to deal in the Software without restriction.\n\nint x; */",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in [*texts.items(), (2, texts[2])]], "doc_id long, text string, family int")
    got = sorted((r.doc_id, r.paragraph, r.family) for r in find_licences(docs, model).collect())
    assert [g[::2] for g in got] == [(1, "Apache"), (2, "MIT"), (2, "MIT"), (3, "Creative Commons"), (4, "GPL"), (9, "BSD"), (10, "MIT")]
    assert [g[1] for g in got if g[0] < 10] == [1, 0, 0, 0, 0, 1]
    assert find_licences(docs.limit(0), model).count() == 0


def test_unseen_wordings(spark, model):
    """None of these sentences, made up for the test, follows a pattern that the classifier learnt from."""
    notices = {
        "These fonts come under the MIT license.": "MIT", "Everything in this repository may be used according to the Apache License 2.0": "Apache", "Terms: GNU General Public License v2": "GPL",
        "This plugin has a BSD license": "BSD", "Photos by Ann, CC BY-SA 4.0": "Creative Commons", "We release the weights with an Apache-2.0 license.": "Apache",
        "You are free to share this text under the terms of CC BY 4.0": "Creative Commons", "Parts of this module fall under the Mozilla Public License 2.0.": "MPL",
        "This package is free software under the GNU LGPL": "LGPL", "Source files carry the ISC license": "ISC", "The server is open source, AGPLv3 licensed.": "AGPL", "Published with the Boost Software License": "Boost",
    }
    others = [
        "Nobody in the office understood the GPL.", "MIT opened a new laboratory in spring.", "The zlib library is fast.", "My licence was stolen on the train.", "Apache is a web server.",
        "The judge asked whether the Apache License covers patents.", "Creative Commons was founded by a group of lawyers.", "BSD systems run on old machines.",
        "Please ask for permission before you copy these pictures.", "An eclipse will be seen by the public in May.",
    ]
    texts = [*notices, *others]
    got = {texts[r.doc_id]: r.family for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    named = {t: f for t, f in got.items() if f != "unknown"}
    right = sum(notices.get(t) == f for t, f in named.items())
    assert right == len(named) and right / len(notices) >= 0.5


def test_fits_without_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    assert find_licences(docs, fit_licences(docs)).count() == 0
