"""Text templates used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Reference text for the license ``label``. Matching ignores case and punctuation.

    A match may differ from ``text``, but must contain all ``key_phrases`` verbatim. If none are
    given, the whole text is used as the key phrase.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_TEMPLATES = (
    Template("mit_name", "mit", "MIT License"),
    Template("apache_name", "apache", "Apache License"),
    Template("gpl_name", "gpl", "General Public License"),
)

# The names of common open licenses, and the opening words of their standard notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template(
        "lgpl_name",
        "lgpl",
        "GNU Lesser General Public License",
        ("lesser general public",),
    ),
    Template(
        "agpl_name",
        "agpl",
        "GNU Affero General Public License",
        ("affero general public",),
    ),
    Template("mpl_name", "mpl", "Mozilla Public License"),
    Template("cc_by_code", "cc-by", "CC BY 4.0"),
    Template("cc_by_sa_code", "cc-by-sa", "CC BY-SA"),
    Template("cc_by_nc_code", "cc-by-nc", "CC BY-NC"),
    Template("cc_by_nd_code", "cc-by-nd", "CC BY-ND"),
    Template("cc_zero_code", "cc0", "CC0 1.0"),
    Template("cc_by_name", "cc-by", "Creative Commons Attribution 4.0"),
    Template("cc_by_sa_name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc_by_nc_name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template(
        "mit_notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache_notice",
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License",
        ("apache license", "in compliance with"),
    ),
    Template(
        "gpl_notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("gnu general public license", "free software foundation"),
    ),
    Template(
        "bsd_notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc_notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "unlicense_notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
