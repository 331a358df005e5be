"""Licences that differ from a better-known one by a sentence, titles of full texts, and identifier lines."""

from tierline.llm.licenses import SENTENCES, scan_licenses


def text(*names):
    return "\n\n".join(f"{SENTENCES[n]}." for n in names)


def test_close_relatives_are_told_apart(spark):
    bsd = text("bsd-grant", "bsd-source", "bsd-binary")
    names, as_is = SENTENCES["bsd-names"], text("bsd-as-is")
    acknowledgement = SENTENCES["bsd-advertising"] + ":\n  This product includes software developed by Somebody.\n"
    long_name = "Somebody, " * 40 + "Inc."
    rows = {
        f"{bsd}\n3. {acknowledgement}\n4. {names}.\n\n{as_is}": ["BSD-4-Clause"],
        f"{bsd}\n3. {names.replace('the copyright holder', long_name)}.\n\n{as_is}": ["BSD-3-Clause"],
        f"{bsd}\n\n{as_is}": ["BSD-2-Clause"],
        text("mit-grant", "mit-keep-notice", "json-good", "mit-as-is", "mit-liability"): ["JSON"],
        "   Apache License\n      Version 2.0, January 2004\n   http://www.apache.org/licenses/\n": ["Apache-2.0"],
        f"GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble\n\nHow to Apply These Terms to Your New Programs\n\nThis program is free software: {text('gpl3-later')}": ["GPL-3.0-only"],
        f"This library is free software; {text('lgpl21-later')}": ["LGPL-2.1-or-later"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": ["GPL-2.0-or-later"],
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC */\nthis or that and more": ["MIT", "Apache-2.0", "ISC"],
        "This and that or SPDX-License-Identifier: nothing known": [],
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(frame).collect()}
    assert [found[i] for i in range(len(rows))] == list(rows.values())
