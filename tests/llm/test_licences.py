"""Licence notices written in ways that the model was not fitted on. All made up for the test."""

from rivulet.llm import licences

NOTICES = {
    "Code here is licensed under the Apache License, Version 2.0, unless stated otherwise.": "apache",
    "© 2021. Released under the MIT licence": "mit",
    "this work is licensed under the gnu general public license, version 2": "gpl",
    "Text: licensed under CC BY-NC 3.0": "cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by-sa",
    "Licensed under the Nobody Public Terms, see the LICENSE file.": "unknown",
    "The driver renewed a license for the boat.": None, "Nothing of the kind.": None, "": None, None: None,
    "No permission\nwas asked": None,
}


def test_notices(spark):
    texts = list(NOTICES) + ["word " * 20000 + "Released under the MIT License. " + "word " * 500,
                             "Some text.\nLicensed under CC BY-NC 4.0.\nMore."]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, licence int")
    got = {r.doc_id: r for r in licences.scan_licences(documents).collect()}
    assert {t: got[i].licence for i, t in enumerate(NOTICES)} == NOTICES
    assert got[len(texts) - 2].licence == "mit"
    assert [(n.line, n.family, n.confirmed) for n in got[len(texts) - 1].notices] == [(1, "cc-by-nc", True)]
    assert licences.scan_licences(documents.limit(0)).count() == 0


def test_whole_notice_after_a_cut_one(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = ["word " * 52 + notice + " word" * 40, "The GNU General Public License is long. " + "word " * 70 + notice]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.licence for r in licences.scan_licences(documents).orderBy("doc_id").collect()] == ["gpl", "gpl"]


WRAPPED = {
    """Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.""": ("mit", 2),
    """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful.""": ("gpl", 0),
    """A tool for nothing.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.""": ("bsd", 1),
    "Released under the MIT License.\nThe pictures are\nlicensed under\nCC BY-NC 4.0.": ("mit", 0),
}


def test_wrapped_notices(spark):
    documents = spark.createDataFrame(list(enumerate(WRAPPED)), "doc_id long, text string")
    for r in licences.scan_licences(documents).collect():
        family, line = list(WRAPPED.values())[r.doc_id]
        assert (family, line) in [(n.family, n.line) for n in r.notices if n.confirmed], r
        assert r.licence == family or r.doc_id == 3
        assert r.doc_id != 3 or (2, "cc-by-nc", True) in [(n.line, n.family, n.confirmed) for n in r.notices]


def test_notices_that_only_name_the_licence(spark):
    named = {"Released under GPL-3.0.": "gpl", "Distributed under the terms of the GNU GPL v3": "gpl", "Content: CC BY-SA 4.0": "cc-by-sa",
             "BSD-3-Clause": "bsd", "Mozilla Public 2.0": "mpl", "Apache-2.0": "apache", "Available under MIT.": "mit", "CC0 1.0": "public-domain",
             "Apache Spark 3.5 runs here.": None, "Der Hund kam mit.": None, "The engine has 1800 cc and 4 valves.": None}
    documents = spark.createDataFrame(list(enumerate(named)), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(documents).collect()}
    assert {t: got[i] for i, t in enumerate(named)} == named


def licences_of(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(documents).collect()}
    return {text: got[i] for i, text in enumerate(texts)}


def test_words_that_change_the_meaning(spark):
    expected = {
        "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "licensed under CC BY-ND 4.0": "cc-by-nd",
        "not licensed under the MIT License": "unknown", "This code isn't released under GPL-3.0.": "unknown",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "isc",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "gpl", "The MIT License (MIT)\n\nCopyright (c) 2020 Nobody": "mit",
        "Made available under the Eclipse Public License 2.0": "epl",
    }
    assert licences_of(spark, expected) == expected


# Made up for the test; the model is fitted on none of them.
UNSEEN = {
    "The source is available under the Apache License 2.0": "apache", "Code licence: MIT License, see below": "mit",
    "You can use this library under the terms of the MIT license.": "mit", "License: GPLv2 or later": "gpl",
    "This package is published under the GNU Affero General Public License v3.0": "gpl",
    "Distributed under the BSD 2-Clause License": "bsd", "All photos licensed under CC BY-SA 3.0": "cc-by-sa",
    "The article is licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by",
    "Images: CC BY-NC-ND 2.0": "cc-by-nc-nd", "Covered by the Mozilla Public License, version 2.0": "mpl",
    "This dataset is released under CC0 1.0": "public-domain", "Licensed under ISC license": "isc",
    "Licensed under the Universal Permissive License v 1.0": None, "Released under the Microsoft Public License": None,
    "Licensed under the Open Software License 3.0": None, "Released under the Do What You Want licence": None,
    "This work is under the Open Government Licence v3.0": None, "Licensed under the zlib/libpng License": None,
    "The committee discussed the GNU General Public License at length.": None, "The licence fee for the MIT campus rose.": None,
    "A permission slip is needed for the public pool.": None, "He copied the letter, cc by mail, to 2 people.": None,
}


def test_precision_on_unseen_notices(spark):
    named = {text: family for text, family in licences_of(spark, UNSEEN).items() if family not in (None, "unknown")}
    wrong = {text: family for text, family in named.items() if UNSEEN[text] != family}
    assert not wrong
    assert len(named) >= 0.7 * sum(family is not None for family in UNSEEN.values())
