"""Licences of one family are told apart by their versions and terms."""

from __future__ import annotations

import time

from recordwatch.llm import licences

CC = "This work is licensed under a Creative Commons"
WHOLE = dict(licences.TEMPLATES)
NOTICES = {
    WHOLE["BSD-2-Clause"]: ["BSD-2-Clause"],
    "1. " + WHOLE["BSD-3-Clause"].replace("Neither", "3. Neither"): ["BSD-3-Clause"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": ["BSD"],
    "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
    f"{CC} Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    f"{CC} Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
    f"{CC} Attribution 3.0 Unported License.": ["CC-BY-3.0"],
    f"{CC} Attribution 2.5 License.": [],
    "Licensed under the Apache License, Version 1.1.": [],
    WHOLE["ISC"]: ["ISC"],
}


def test_notices_name_their_own_licence_or_none(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {i: [] for i in range(len(NOTICES))}
    for row in licences.licence_notices(docs).collect():
        found[row.doc_id].append(row.licence)
    assert list(found.values()) == list(NOTICES.values())


def test_many_notices_in_one_text(spark):
    docs = spark.createDataFrame([(1, "Licensed under the MIT License. Or so. " * 40_000)], "doc_id long, text string")
    began = time.monotonic()
    assert licences.licence_notices(docs).count() == 40_000
    assert time.monotonic() - began < 120
