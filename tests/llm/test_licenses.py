"""Licences whose wording names an organisation, and full licence texts where the machine has them."""

from __future__ import annotations

import os

import pytest

from weekcast.llm.licenses import with_licenses

GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
   This product includes software developed by the Example Organization.
"""
NAMES = """4. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived
   from this software without specific prior written permission.
"""


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.licenses for r in with_licenses(docs).orderBy("doc_id").collect()]


def test_bsd_licences_of_any_organisation(spark):
    assert found(spark, [
        GRANT, GRANT + NAMES.format("Example Corp."), GRANT + NAMES.format("the University of\n   Example, Inc."),
        GRANT + ADVERTISING + NAMES.format("the Example Organization"),
        GRANT + "3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
        "License: MIT", "name: x\nLicense: Apache-2.0\n", "the license may vary", None, "",
    ]) == [["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause"], ["BSD-4-Clause"], ["BSD-3-Clause"], ["MIT"], ["Apache-2.0"], [], [], []]


@pytest.mark.parametrize("name,spdx", [("Apache-2.0", "Apache-2.0"), ("GPL-3", "GPL-3.0"), ("GPL-2", "GPL-2.0"), ("LGPL-3", "LGPL-3.0"),
                                       ("LGPL-2.1", "LGPL-2.1"), ("MPL-2.0", "MPL-2.0")])
def test_full_texts(spark, name, spdx):
    path = f"/usr/share/common-licenses/{name}"
    if not os.path.exists(path):
        pytest.skip("no licence texts here")
    with open(path) as file:
        licenses = found(spark, [file.read()])[0]
    assert licenses and all(x.startswith(spdx) for x in licenses)
