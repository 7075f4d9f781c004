"""Signature rules for licence notices.

Patterns are matched on text with ASCII capitals lowered. ``_`` in a pattern
stands for any gap between two words (blanks, punctuation, line breaks), also
one of typographic marks, and ``~`` for blanks and quotes, if any.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Characters of a word are digits, letters a-z and everything beyond ASCII.
WORD_BYTE = rb"0-9a-z\x80-\xff"
GAP = rb"[^" + WORD_BYTE + rb"]+"

# In notices, marks beyond ASCII part words too: no-break and other spaces,
# quotes, dashes, and the signs for copyright and trademarks, in UTF-8.
MARKS_OF_2 = rb"\xc2[\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf]"
MARKS_OF_3 = rb"\xe2\x80[\x80-\xbf]|\xe2\x81[\x80-\xaf]|\xe2\x84\xa2|\xe2\x88\x92|\xe3\x80[\x80-\x82\x88-\x91]|\xef\xbb\xbf"
MARK = MARKS_OF_2 + b"|" + MARKS_OF_3
NOTICE_GAP = rb"(?:[^" + WORD_BYTE + rb"]|" + MARK + rb")++"
NOTICE_WORD = rb"(?:[0-9a-z]|(?!" + MARK + rb")[\x80-\xff])"
WORD_START = rb"(?<![0-9a-z])(?:(?<![\x80-\xff])|(?<=" + MARKS_OF_2 + rb")|(?<=" + MARKS_OF_3 + rb"))"
WORD_END = rb"(?!" + NOTICE_WORD + rb")"

# Priorities: a lower one wins over what it overlaps.
TAG, TEXT, NOTICE, NAME, GENERAL = range(5)

# (label, name as a pattern, a word that every match of the name holds).
NAMES = [
    ("apache-2.0", r"apache_(?:software_)?(?:license|licence)(?:_version)?_2(?:\.0)?|apache_2(?:\.0)?", "apache"),
    ("apache-1.1", r"apache_(?:software_)?(?:license|licence)(?:_version)?_1\.1", "apache"),
    ("apache-1.0", r"apache_(?:software_)?(?:license|licence)(?:_version)?_1\.0", "apache"),
    ("mit", r"mit(?:_x11)?_(?:license|licence)|expat_(?:license|licence)", "licen"),
    ("mit-0", r"mit_(?:no_attribution|0)_license", "licen"),
    ("isc", r"isc_(?:license|licence)", "isc"),
    ("bsd-2-clause", r"(?:2|two)_clause_bsd(?:_license)?|bsd_(?:2|two)_clause(?:_license)?|(?:simplified|freebsd)_bsd(?:_license)?", "bsd"),
    ("bsd-3-clause", r"(?:3|three)_clause_bsd(?:_license)?|bsd_(?:3|three)_clause(?:_license)?|(?:new|modified|revised)_bsd(?:_license)?", "bsd"),
    ("bsd-4-clause", r"(?:4|four)_clause_bsd(?:_license)?|bsd_(?:4|four)_clause(?:_license)?|original_bsd(?:_license)?", "bsd"),
    ("0bsd", r"(?:0|zero)_clause_bsd(?:_license)?|0bsd", "bsd"),
    ("bsd", r"bsd(?:_style)?_(?:license|licence)", "bsd"),
    ("gpl-1.0", r"gnu_general_public_license_(?:version_|v)?1(?:\.0)?|gpl_?v?_?1(?:\.0)?", "gpl|general"),
    ("gpl-2.0", r"(?:gnu_)?general_public_license_(?:version_|v)?2(?:\.0)?|(?:gnu_)?gpl_?v?_?2(?:\.0)?", "gpl|general"),
    ("gpl-3.0", r"(?:gnu_)?general_public_license_(?:version_|v)?3(?:\.0)?|(?:gnu_)?gpl_?v?_?3(?:\.0)?", "gpl|general"),
    ("lgpl-2.0", r"(?:gnu_)?library_general_public_license_(?:version_|v)?2(?:\.0)?", "library"),
    ("lgpl-2.1", r"(?:gnu_)?lesser_general_public_license_(?:version_|v)?2\.1|(?:gnu_)?lgpl_?v?_?2\.1", "lgpl|lesser"),
    ("lgpl-3.0", r"(?:gnu_)?lesser_general_public_license_(?:version_|v)?3(?:\.0)?|(?:gnu_)?lgpl_?v?_?3(?:\.0)?", "lgpl|lesser"),
    ("agpl-3.0", r"(?:gnu_)?affero_general_public_license(?:_(?:version_|v)?3(?:\.0)?)?|(?:gnu_)?agpl_?v?_?3(?:\.0)?", "agpl|affero"),
    ("gfdl-1.3", r"(?:gnu_)?free_documentation_license(?:_(?:version_|v)?1\.3)?", "documentation"),
    ("mpl-1.1", r"mozilla_public_license_(?:version_|v_?)?1\.1|mpl_1\.1", "mpl|mozilla"),
    ("mpl-2.0", r"mozilla_public_license(?:_(?:version_|v_?)?2(?:\.0)?)?|mpl_2\.0", "mpl|mozilla"),
    ("epl-1.0", r"eclipse_public_license_(?:version_|v_?)?1(?:\.0)?|epl_1\.0", "epl|eclipse"),
    ("epl-2.0", r"eclipse_public_license_(?:version_|v_?)?2(?:\.0)?|epl_2\.0", "epl|eclipse"),
    ("edl-1.0", r"eclipse_distribution_license(?:_(?:version_|v_?)?1(?:\.0)?)?", "eclipse"),
    ("cddl-1.0", r"common_development_and_distribution_license(?:_(?:version_|v_?)?1(?:\.0)?)?|cddl_1\.0", "cddl|development"),
    ("cddl-1.1", r"common_development_and_distribution_license_(?:version_|v_?)?1\.1|cddl_1\.1", "cddl|development"),
    ("cpl-1.0", r"common_public_license(?:_(?:version_|v_?)?1(?:\.0)?)?", "common"),
    ("eupl-1.2", r"european_union_public_licen[cs]e(?:_(?:version_|v_?)?1\.2)?|eupl_1\.2", "eupl|european"),
    ("osl-3.0", r"open_software_license(?:_(?:version_|v_?)?3(?:\.0)?)?", "open"),
    ("afl-3.0", r"academic_free_license(?:_(?:version_|v_?)?3(?:\.0)?)?", "academic"),
    ("artistic-1.0", r"artistic_license_1(?:\.0)?", "artistic"),
    ("artistic-2.0", r"artistic_license(?:_2(?:\.0)?)?", "artistic"),
    ("bsl-1.0", r"boost_software_license(?:_(?:version_|v_?)?1(?:\.0)?)?", "boost"),
    ("busl-1.1", r"business_source_license(?:_(?:version_|v_?)?1\.1)?", "business"),
    ("elastic-2.0", r"elastic_license(?:_(?:version_|v_?)?2(?:\.0)?)?", "elastic"),
    ("sspl-1.0", r"server_side_public_license(?:_(?:version_|v_?)?1)?", "server"),
    ("zlib", r"zlib(?:_libpng)?_license", "zlib"),
    ("libpng", r"libpng_license", "libpng"),
    ("openssl", r"openssl_license", "openssl"),
    ("openldap", r"openldap_public_license", "openldap"),
    ("php-3.01", r"php_license(?:_(?:version_|v_?)?3\.01)?", "php"),
    ("python-2.0", r"(?:python_software_foundation|psf)_license(?:_version_2)?", "python|psf"),
    ("ruby", r"ruby_license", "ruby"),
    ("postgresql", r"postgresql_licen[cs]e", "postgresql"),
    ("unlicense", r"the_unlicense|unlicense_org", "unlicense"),
    ("wtfpl", r"do_what_the_fuck_you_want_to_public_license|wtfpl", "wtf|fuck"),
    ("ofl-1.1", r"sil_open_font_license(?:_(?:version_|v_?)?1\.1)?|ofl_1\.1", "ofl|open"),
    ("odbl-1.0", r"open_(?:database|data_commons_open_database)_license(?:_v?_?1(?:\.0)?)?|odbl", "odbl|open"),
    ("odc-by-1.0", r"open_data_commons_attribution_license", "commons"),
    ("pddl-1.0", r"public_domain_dedication_and_license", "dedication"),
    ("ms-pl", r"microsoft_public_license", "microsoft"),
    ("ms-rl", r"microsoft_reciprocal_license", "microsoft"),
    ("ncsa", r"(?:university_of_illinois_)?ncsa_open_source_license", "ncsa"),
    ("upl-1.0", r"universal_permissive_license", "universal"),
    ("vim", r"vim_license", "vim"),
    ("w3c", r"w3c_software_(?:notice_and_)?license", "w3c"),
    ("x11", r"x11_license", "x11"),
    ("zpl-2.1", r"zope_public_license", "zope"),
    ("cc0-1.0", r"cc0(?:_1\.0)?|creative_commons_(?:zero|cc0)(?:_v?1\.0)?(?:_universal)?", "cc|creative"),
    ("cc-by-nc-sa", r"cc_by_nc_sa|creative_commons_attribution_non_?commercial_share_?alike", "cc|creative"),
    ("cc-by-nc-nd", r"cc_by_nc_nd|creative_commons_attribution_non_?commercial_no_?deriv\w*", "cc|creative"),
    ("cc-by-nc", r"cc_by_nc|creative_commons_attribution_non_?commercial", "cc|creative"),
    ("cc-by-sa", r"cc_by_sa|creative_commons_attribution_share_?alike", "cc|creative"),
    ("cc-by-nd", r"cc_by_nd|creative_commons_attribution_no_?deriv\w*", "cc|creative"),
    ("cc-by", r"cc_by|creative_commons_attribution", "cc|creative"),
    ("gpl", r"gnu_general_public_license|gnu_gpl", "gnu"),
    ("lgpl", r"lesser_general_public_license|gnu_lgpl", "lgpl|lesser"),
]

# How a licence is named in running text; every name is tried in each.
USES = [
    (NOTICE, r"(?:licen[cs]ed|released|distributed|available|published|provided|covered)_(?:\w+_)?(?:under|by)_(?:the_)?(?:terms_of_)?(?:the_)?(?:{name})"),
    (NOTICE, r"(?:subject_to|governed_by|in_accordance_with)_(?:the_)?(?:terms_of_)?(?:the_)?(?:{name})"),
    (NOTICE, r"(?:license|licence)[ \t]*[:=]~(?:the_)?(?:{name})"),
    (NAME, r"(?:{name})"),
]

# Phrases from the licences' own texts and from notices that name none.
PHRASES = [
    ("mit", TEXT, "permission_is_hereby_granted_free_of_charge_to_any_person_obtaining_a_copy", "hereby"),
    ("isc", TEXT, "permission_to_use_copy_modify_and_or_distribute_this_software_for_any_purpose", "permission"),
    ("bsd", TEXT, "redistribution_and_use_in_source_and_binary_forms_with_or_without_modification", "redistribution"),
    ("bsd-3-clause", TEXT, "neither_the_name_of_.{1,80}_nor_the_names_of_its_contributors_may_be_used", "neither"),
    ("bsd-4-clause", TEXT, "all_advertising_materials_mentioning_features_or_use_of_this_software", "advertising"),
    ("gpl", TEXT, "this_program_is_free_software_you_can_redistribute_it_and_or_modify", "free"),
    ("lgpl", TEXT, "this_library_is_free_software_you_can_redistribute_it_and_or_modify", "library"),
    ("mpl-2.0", TEXT, r"this_source_code_form_is_subject_to_the_terms_of_the_mozilla_public_license", "mozilla"),
    ("bsl-1.0", TEXT, "permission_is_hereby_granted_free_of_charge_to_any_person_or_organization", "organization"),
    ("zlib", TEXT, "altered_source_versions_must_be_plainly_marked_as_such", "altered"),
    ("unlicense", TEXT, "this_is_free_and_unencumbered_software_released_into_the_public_domain", "unencumbered"),
    ("public-domain", NOTICE, "(?:released|placed|dedicated)_(?:in|into|to)_the_public_domain", "domain"),
    ("public-domain", NAME, "(?:is|are)_in_the_public_domain", "domain"),
    ("reserved", NOTICE, "all_rights_reserved", "reserved"),
    ("reserved", NOTICE, "alle_rechte_vorbehalten", "vorbehalten"),
    ("reserved", NOTICE, "tous_droits_r.{1,2}serv.{1,2}s", "droits"),
    ("reserved", NOTICE, "todos_los_derechos_reservados", "derechos"),
    ("copyright", GENERAL, r"copyright_(?:c_)?(?:19|20)\d\d", "copyright"),
    ("proprietary", NOTICE, "proprietary_and_confidential|confidential_and_proprietary", "proprietary"),
    ("proprietary", NOTICE, "unauthori[sz]ed_copying_of_this_(?:file|work)", "copying"),
    ("unknown-license", GENERAL, "licen[cs]ed_under|see_(?:the_)?licen[cs]e", "licen"),
]

# A text without any of these holds no match of any rule.
ANCHORS = [
    w.encode()
    for w in """licen gpl spdx copyright reserv vorbehalten droits permission redistribution domain free creative cc
    bsd apache mpl epl cddl eupl wtfpl ofl odbl lgpl proprietary confidential copying altered advertising neither
    unencumbered""".split()
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


def _rule(label: str, priority: int, pattern: str, keyword: str) -> Rule:
    body = pattern.encode().replace(rb"\w", NOTICE_WORD).replace(b"_?", b"(?:" + NOTICE_GAP + b")?").replace(b"_", NOTICE_GAP)
    body = body.replace(b"~", rb"(?:[ \t\"']|" + MARK + rb")*+")
    whole = WORD_START + rb"(?:" + body + rb")" + WORD_END
    return Rule(label, priority, tuple(k.encode() for k in keyword.split("|")), re.compile(whole, re.DOTALL))


def all_rules() -> list[Rule]:
    """Several hundred rules: each name in each use, each name as an SPDX tag,
    and the phrases."""
    rules = [_rule(label, p, use.replace("{name}", name), word) for p, use in USES for label, name, word in NAMES]
    for label in sorted({label for label, *_ in NAMES}):
        tag = "spdx_license_identifier[ \t:]+" + re.escape(label).replace("_", " ")
        rules.append(_rule(label, TAG, tag + r"(?:-only|-or-later|-\d\.\d)?", "spdx"))
    rules += [_rule(label, priority, pattern, word) for label, priority, pattern, word in PHRASES]
    return sorted(rules, key=lambda r: r.priority)
