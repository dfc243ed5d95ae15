"""License signature rules, listed in tie-breaking order.

Patterns match whole words in normalised text: A to Z are lower-cased and every non-alphanumeric ASCII character is
replaced by a space. A space in a pattern matches one or more spaces, so ``cc by nc 4 0`` matches "CC BY-NC 4.0".
Each pattern has a keyword that any match must contain. It acts as a prefilter: texts without it skip the pattern.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of the evidence a match provides. When matches overlap, the higher priority takes precedence."""

    MENTION = 1
    NAME = 2
    NOTICE = 3
    WORDING = 4
    TAG = 5
    DENIAL = 6


class Rule(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping matches."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str


MENTION, NAME, NOTICE, WORDING, TAG, DENIAL = Priority

_LICENSE = "licen[sc]e"
_VERSION = "(?:version |v ?)?"
_UNDER = "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"
_OSI = "opensource org licenses?"
_CC = "creative commons attribution"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

_SIGNATURES = {
    None: [
        (
            DENIAL,
            "not",
            rf"not {_UNDER}(?:gnu )?(?:[al]?gpl(?:v[23])?|general public|mit|bsd|apache)(?: {_LICENSE})?",
        ),
        (DENIAL, "domain", r"not (?:yet )?in the public domain"),
        (DENIAL, "commons", rf"not {_UNDER}creative commons"),
    ],
    "mit": [
        (TAG, "spdx", rf"{_SPDX} mit(?! 0\b)"),
        (
            WORDING,
            "hereby",
            r"permission is hereby granted free of charge to any person obtaining a copy of this",
        ),
        (
            WORDING,
            "substantial",
            r"permission notice shall be included in all copies or substantial portions",
        ),
        (NOTICE, "mit", rf"{_UNDER}mit(?! 0\b| no attribution)(?: {_LICENSE})?"),
        (NOTICE, "mit", rf"governed by an? mit style {_LICENSE}"),
        (NAME, "opensource", rf"{_OSI} mit(?! 0\b)"),
        (NAME, "expat", rf"expat {_LICENSE}"),
        (NAME, "lizenz", r"mit lizenz (?:veröffentlicht|lizenziert)"),
        (NAME, "mit", r"(?:sous licence|licencia|licenza|licença) mit"),
        (MENTION, "mit", r"mit license"),
        (MENTION, "licence", r"mit licence"),
        (MENTION, "mit", r"mit licen[sc]ed"),
    ],
    "mit-0": [
        (TAG, "spdx", rf"{_SPDX} mit 0"),
        (NAME, "attribution", r"mit no attribution"),
    ],
    "apache": [
        (TAG, "spdx", rf"{_SPDX} apache [12] [01]"),
        (
            WORDING,
            "reproduction",
            r"terms and conditions for use reproduction and distribution",
        ),
        (
            WORDING,
            "apache",
            r"includes software developed (?:by|at) the apache software foundation",
        ),
        (
            NOTICE,
            "apache",
            rf"{_UNDER}apache(?: software)?(?: {_LICENSE})?(?: {_VERSION}[12](?: [01])?)?",
        ),
        (NOTICE, "asf", r"licensed to the apache software foundation asf"),
        (NAME, "apache", r"apache org licenses license [12] [01]"),
        (NAME, "apache", rf"apache (?:software )?{_LICENSE} {_VERSION}[12](?: [01])?"),
        (NAME, "apache", rf"apache 2(?: 0)? (?:{_LICENSE}d?|lizenz)"),
        (NAME, "apache", r"(?:licence|licencia|licenza|licença) apache"),
        (MENTION, "apache", r"apache license"),
        (MENTION, "apache", r"apache (?:licence|lizenz)"),
    ],
    "agpl": [
        (TAG, "spdx", rf"{_SPDX} agpl [13] 0(?: only| or later)?"),
        (
            WORDING,
            "remote",
            r"remote network interaction use with the gnu general public license",
        ),
        (
            NOTICE,
            "affero",
            rf"{_UNDER}(?:gnu )?affero (?:general public {_LICENSE}|gpl)",
        ),
        (
            NAME,
            "affero",
            rf"(?:gnu )?affero (?:general public {_LICENSE}|gpl)(?: {_VERSION}[13](?: 0)?)?",
        ),
        (NAME, "agpl", r"gnu org licenses agpl"),
        (NAME, "agplv3", r"agplv3"),
        (MENTION, "agpl", r"agpl"),
    ],
    "lgpl": [
        (TAG, "spdx", rf"{_SPDX} lgpl [23] [01](?: only| or later)?"),
        (
            WORDING,
            "gnu",
            r"modify it under the terms of the gnu (?:lesser|library) general public license",
        ),
        (
            NOTICE,
            "lesser",
            rf"{_UNDER}(?:gnu )?lesser (?:general public {_LICENSE}|gpl)",
        ),
        (
            NAME,
            "lesser",
            rf"(?:gnu )?lesser (?:general public {_LICENSE}|gpl)(?: {_VERSION}[23](?: [01])?)?",
        ),
        (
            NAME,
            "library",
            rf"(?:gnu )?library general public {_LICENSE}(?: {_VERSION}2(?: 0)?)?",
        ),
        (NAME, "lgpl", r"gnu org licenses (?:old licenses )?lgpl"),
        (NAME, "lgplv2", r"lgplv2(?: 1)?"),
        (NAME, "lgplv3", r"lgplv3"),
        (MENTION, "lgpl", r"lgpl"),
    ],
    "gpl": [
        (TAG, "spdx", rf"{_SPDX} gpl [123] 0(?: only| or later)?"),
        (
            WORDING,
            "gnu",
            r"modify it under the terms of the gnu general public license",
        ),
        (WORDING, "copyleft", r"gnu general public license is a free copyleft license"),
        (
            NOTICE,
            "received",
            r"should have received a copy of the gnu general public license",
        ),
        (
            NOTICE,
            "general",
            rf"{_UNDER}(?:gnu )?general public {_LICENSE}(?: {_VERSION}[123])?",
        ),
        (NOTICE, "gpl", rf"{_UNDER}(?:gnu )?gpl"),
        (NAME, "general", rf"general public {_LICENSE} {_VERSION}[123](?: 0)?"),
        (NAME, "gpl", r"gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
        (NAME, "gpl", rf"gpl {_VERSION}[123](?: 0)?"),
        (NAME, "gplv2", r"gplv2"),
        (NAME, "gplv3", r"gplv3"),
        (NAME, "générale", r"licence publique générale gnu"),
        (NAME, "pública", r"licencia pública general (?:de )?gnu"),
        (MENTION, "general", r"general public license"),
        (MENTION, "licence", r"general public licence"),
        (MENTION, "gpl", rf"(?:gnu gpl|gpl {_LICENSE}d?)"),
    ],
    "gfdl": [
        (TAG, "spdx", rf"{_SPDX} gfdl 1 [123]"),
        (
            WORDING,
            "invariant",
            r"with no invariant sections (?:with )?no front cover texts",
        ),
        (NAME, "documentation", rf"(?:gnu )?free documentation {_LICENSE}"),
        (NAME, "dokumentation", r"gnu lizenz für freie dokumentation"),
        (MENTION, "gfdl", r"gfdl"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            r"redistribution and use in source and binary forms with or without modification",
        ),
        (NOTICE, "bsd", rf"governed by a bsd style {_LICENSE}"),
        (NOTICE, "bsd", rf"{_UNDER}bsd {_LICENSE}"),
        (MENTION, "bsd", rf"bsd (?:style |like )?(?:{_LICENSE}d?|lizenz)"),
    ],
    "bsd-2-clause": [
        (TAG, "spdx", rf"{_SPDX} bsd 2 clause"),
        (NAME, "clause", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
        (NAME, "simplified", r"simplified bsd"),
        (NAME, "freebsd", rf"freebsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", rf"{_SPDX} bsd 3 clause"),
        (
            WORDING,
            "endorse",
            r"nor the names of its contributors may be used to endorse or promote products",
        ),
        (NAME, "clause", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
        (NAME, "bsd", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    ],
    "bsd-4-clause": [
        (TAG, "spdx", rf"{_SPDX} bsd 4 clause"),
        (
            WORDING,
            "advertising",
            r"all advertising materials mentioning features or use of this software",
        ),
        (NAME, "clause", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ],
    "0bsd": [
        (TAG, "spdx", rf"{_SPDX} 0bsd"),
        (NAME, "zero", r"(?:bsd zero clause|zero clause bsd)"),
    ],
    "isc": [
        (TAG, "spdx", rf"{_SPDX} isc"),
        (
            WORDING,
            "fee",
            r"distribute this software for any purpose with or without fee is hereby granted provided",
        ),
        (NAME, "isc", rf"isc {_LICENSE}"),
    ],
    "mpl": [
        (TAG, "spdx", rf"{_SPDX} mpl [12] [01]"),
        (WORDING, "mpl", r"if a copy of the mpl was not distributed with this file"),
        (
            NOTICE,
            "mozilla",
            rf"subject to the (?:terms of the )?mozilla public {_LICENSE}",
        ),
        (NAME, "mozilla", rf"mozilla public {_LICENSE}"),
        (NAME, "mozilla", r"mozilla org mpl"),
        (NAME, "mpl", rf"mpl {_VERSION}[12] [01]"),
    ],
    "epl": [
        (TAG, "spdx", rf"{_SPDX} epl [12] 0"),
        (NAME, "eclipse", rf"eclipse public {_LICENSE}"),
        (NAME, "eclipse", r"eclipse org legal epl"),
        (NAME, "epl", rf"epl {_VERSION}[12] 0"),
    ],
    "cddl": [
        (TAG, "spdx", rf"{_SPDX} cddl 1 [01]"),
        (NAME, "distribution", rf"common development and distribution {_LICENSE}"),
        (MENTION, "cddl", r"cddl"),
    ],
    "cpl": [
        (TAG, "spdx", rf"{_SPDX} cpl 1 0"),
        (NAME, "common", rf"common public {_LICENSE}"),
    ],
    "eupl": [
        (TAG, "spdx", rf"{_SPDX} eupl 1 [012]"),
        (NAME, "european", rf"european union public {_LICENSE}"),
        (NAME, "européenne", r"licence publique de l union européenne"),
        (MENTION, "eupl", r"eupl"),
    ],
    "cecill": [
        (TAG, "spdx", rf"{_SPDX} cecill"),
        (
            WORDING,
            "cecill",
            r"governed by the cecill(?: [bc])? license under french law",
        ),
        (NAME, "cecill", rf"(?:licence cecill|cecill(?: [bc])? {_LICENSE})"),
    ],
    "artistic": [
        (TAG, "spdx", rf"{_SPDX} artistic [12] 0"),
        (NOTICE, "perl", r"under the same terms as perl(?: 5)? itself"),
        (NAME, "artistic", rf"artistic {_LICENSE} {_VERSION}[12] 0"),
    ],
    "boost": [
        (TAG, "spdx", rf"{_SPDX} bsl 1 0"),
        (
            WORDING,
            "organization",
            r"granted free of charge to any person or organization obtaining a copy",
        ),
        (NAME, "boost", rf"boost software {_LICENSE}"),
        (NAME, "boost", r"boost org license 1 0 txt"),
    ],
    "zlib": [
        (TAG, "spdx", rf"{_SPDX} zlib"),
        (
            WORDING,
            "misrepresented",
            r"the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", rf"zlib(?: libpng)? {_LICENSE}"),
    ],
    "psf": [
        (TAG, "spdx", rf"{_SPDX} (?:psf|python) 2 0"),
        (NAME, "python", rf"python software foundation {_LICENSE}"),
        (NAME, "psf", rf"psf {_LICENSE}"),
    ],
    "php": [
        (TAG, "spdx", rf"{_SPDX} php 3 01?"),
        (NAME, "php", rf"the php {_LICENSE}"),
    ],
    "postgresql": [
        (TAG, "spdx", rf"{_SPDX} postgresql"),
        (NAME, "postgresql", rf"postgresql {_LICENSE}"),
    ],
    "openssl": [
        (WORDING, "openssl", r"includes software developed by the openssl project"),
        (NAME, "openssl", rf"openssl {_LICENSE}"),
    ],
    "ncsa": [
        (TAG, "spdx", rf"{_SPDX} ncsa"),
        (NAME, "illinois", rf"university of illinois(?: ncsa)? open source {_LICENSE}"),
    ],
    "afl": [
        (TAG, "spdx", rf"{_SPDX} afl [123] [012]"),
        (NAME, "academic", rf"academic free {_LICENSE}"),
    ],
    "osl": [
        (TAG, "spdx", rf"{_SPDX} osl [123] [01]"),
        (NAME, "open", rf"open software {_LICENSE} {_VERSION}[123] [01]"),
    ],
    "ms-pl": [
        (TAG, "spdx", rf"{_SPDX} ms pl"),
        (NAME, "microsoft", rf"microsoft public {_LICENSE}"),
    ],
    "ms-rl": [
        (TAG, "spdx", rf"{_SPDX} ms rl"),
        (NAME, "reciprocal", rf"microsoft reciprocal {_LICENSE}"),
    ],
    "upl": [
        (TAG, "spdx", rf"{_SPDX} upl 1 0"),
        (NAME, "permissive", rf"universal permissive {_LICENSE}"),
    ],
    "ecl": [
        (TAG, "spdx", rf"{_SPDX} ecl [12] 0"),
        (NAME, "educational", rf"educational community {_LICENSE}"),
    ],
    "lppl": [
        (TAG, "spdx", rf"{_SPDX} lppl 1 [0-3][ac]?"),
        (NAME, "latex", rf"latex project public {_LICENSE}"),
    ],
    "ofl": [
        (TAG, "spdx", rf"{_SPDX} ofl 1 [01]"),
        (NAME, "font", rf"(?:sil )?open font {_LICENSE}"),
        (NAME, "ofl", r"scripts sil org ofl"),
    ],
    "mulan": [
        (TAG, "spdx", rf"{_SPDX} mulanpsl [12] 0"),
        (NAME, "mulan", rf"mulan (?:psl|permissive software {_LICENSE})"),
    ],
    "w3c": [
        (TAG, "spdx", rf"{_SPDX} w3c"),
        (
            NAME,
            "w3c",
            rf"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
        ),
    ],
    "unlicense": [
        (TAG, "spdx", rf"{_SPDX} unlicense"),
        (
            WORDING,
            "unencumbered",
            r"free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", r"(?:the unlicense|unlicense org)"),
    ],
    "wtfpl": [
        (TAG, "spdx", rf"{_SPDX} wtfpl"),
        (NAME, "wtfpl", r"wtfpl"),
    ],
    "beerware": [
        (WORDING, "beer", r"this stuff is worth it you can buy me a beer in return"),
        (NAME, "ware", rf"beer ware {_LICENSE}"),
    ],
    "sspl": [
        (TAG, "spdx", rf"{_SPDX} sspl 1 0"),
        (NAME, "server", rf"server side public {_LICENSE}"),
    ],
    "busl": [
        (TAG, "spdx", rf"{_SPDX} busl 1 1"),
        (NAME, "business", rf"business source {_LICENSE}"),
    ],
    "elastic": [
        (TAG, "spdx", rf"{_SPDX} elastic 2 0"),
        (NAME, "elastic", rf"elastic {_LICENSE}"),
    ],
    "polyform": [
        (
            NAME,
            "polyform",
            r"polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
        ),
        (NAME, "polyformproject", r"polyformproject org licenses"),
    ],
    "commons-clause": [
        (NAME, "clause", rf"commons clause {_LICENSE} condition"),
    ],
    "rail": [
        (NAME, "responsible", rf"responsible ai {_LICENSE}s?"),
        (NAME, "openrail", r"openrail(?: m)?"),
    ],
    "cc-by-nc-nd": [
        (TAG, "spdx", rf"{_SPDX} cc by nc nd"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by n(?:c nd|d nc)"),
        (NAME, "attribution", rf"attribution {_NC} {_ND}"),
        (NAME, "nd", r"cc by nc nd"),
    ],
    "cc-by-nc-sa": [
        (TAG, "spdx", rf"{_SPDX} cc by nc sa"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by nc sa"),
        (NAME, "attribution", rf"attribution {_NC} {_SA}"),
        (NAME, "nc", r"cc by nc sa"),
    ],
    "cc-by-nc": [
        (TAG, "spdx", rf"{_SPDX} cc by nc [1-4] [05]"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by nc [1-4] [05]"),
        (NAME, "attribution", rf"attribution {_NC}(?! {_SA}| {_ND})"),
        (NAME, "nc", r"cc by nc(?! sa\b| nd\b)"),
    ],
    "cc-by-nd": [
        (TAG, "spdx", rf"{_SPDX} cc by nd"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by nd [1-4] [05]"),
        (NAME, "attribution", rf"attribution {_ND}"),
        (NAME, "cc", r"cc by nd"),
    ],
    "cc-by-sa": [
        (TAG, "spdx", rf"{_SPDX} cc by sa"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by sa"),
        (NAME, "attribution", rf"attribution {_SA}"),
        (NAME, "cc", r"cc by sa"),
        (NAME, "namensnennung", r"namensnennung weitergabe unter gleichen bedingungen"),
        (NAME, "partage", r"attribution partage dans les mêmes conditions"),
        (NAME, "compartirigual", r"(?:atribución|reconocimiento) compartirigual"),
    ],
    "cc-by": [
        (TAG, "spdx", rf"{_SPDX} cc by [1-4] [05]"),
        (NOTICE, "creativecommons", rf"{_CC_URL} by [1-4] [05]"),
        (NAME, "attribution", rf"{_CC}(?! {_NC}| {_SA}| {_ND}| partage)"),
        (NAME, "cc", r"cc by(?! nc\b| sa\b| nd\b)"),
    ],
    "cc0": [
        (TAG, "spdx", rf"{_SPDX} cc0 1 0"),
        (
            WORDING,
            "waived",
            r"waived all copyright and related or neighbou?ring rights",
        ),
        (NOTICE, "publicdomain", r"creativecommons org publicdomain zero"),
        (NAME, "zero", r"(?:creative commons|cc) zero"),
        (NAME, "cc0", r"cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ],
    "cc": [
        (MENTION, "commons", rf"creative commons (?:{_LICENSE}|lizenz)"),
        (MENTION, "some", r"some rights reserved"),
    ],
    "odbl": [
        (TAG, "spdx", rf"{_SPDX} odbl 1 0"),
        (NAME, "database", rf"open database {_LICENSE}"),
        (MENTION, "odbl", r"odbl"),
    ],
    "odc-by": [
        (NAME, "commons", rf"open data commons attribution {_LICENSE}"),
        (NAME, "odc", r"odc by"),
    ],
    "pddl": [
        (TAG, "spdx", rf"{_SPDX} pddl 1 0"),
        (NAME, "dedication", rf"public domain dedication and {_LICENSE}"),
    ],
    "cdla": [
        (NAME, "community", rf"community data {_LICENSE} agreement"),
        (NAME, "cdla", r"cdla (?:permissive|sharing)"),
    ],
    "open-government": [
        (NAME, "government", rf"open government {_LICENSE}"),
        (NAME, "ouverte", r"licence ouverte (?:open licence|etalab|version [12] 0)"),
        (NAME, "datenlizenz", r"datenlizenz deutschland"),
    ],
    "public-domain": [
        (
            NOTICE,
            "domain",
            r"(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
        ),
        (
            NOTICE,
            "domain",
            r"this (?:work|file|text|image|code|software) is in the public domain",
        ),
        (NOTICE, "publicdomain", r"creativecommons org publicdomain mark"),
        (NAME, "mark", r"public domain mark"),
        (MENTION, "gemeinfrei", r"(?:ist|sind) gemeinfrei"),
    ],
    "all-rights-reserved": [
        (
            WORDING,
            "reproduced",
            r"no part of this (?:publication|book|work|document|website) may be reproduced",
        ),
        (
            NOTICE,
            "copying",
            r"unauthori[sz]ed copying of this file (?:via any medium )?is strictly prohibited",
        ),
        (
            NOTICE,
            "rewritten",
            r"may not be published broadcast rewritten or redistributed",
        ),
        (NAME, "reserved", r"all rights reserved"),
        (NAME, "vorbehalten", r"alle rechte vorbehalten"),
        (NAME, "réservés", r"tous droits réservés"),
        (NAME, "reservados", r"todos (?:los derechos|os direitos) reservados"),
        (NAME, "riservati", r"tutti i diritti riservati"),
        (NAME, "voorbehouden", r"alle rechten voorbehouden"),
    ],
    "proprietary": [
        (
            NOTICE,
            "proprietary",
            r"(?:proprietary and confidential|confidential and proprietary)",
        ),
        (NAME, "agreement", rf"end user {_LICENSE} agreement"),
        (MENTION, "commercial", r"for (?:personal )?non commercial use only"),
    ],
}

RULES = tuple(
    Rule(label, *signature)
    for label, signatures in _SIGNATURES.items()
    for signature in signatures
)
