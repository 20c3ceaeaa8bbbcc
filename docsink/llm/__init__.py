"""Operators that prepare a text corpus for training language models.

Each takes DataFrames with ``doc_id`` and ``text`` columns, plus any others listed in its
docstring. Nothing else in the library depends on this package.
"""

from docsink.llm.backoff import Backoff, backoff_scores
from docsink.llm.bpe import decode, encode
from docsink.llm.chat import ChatTemplate, format_chats
from docsink.llm.fingerprints import Fingerprinter, with_fingerprint
from docsink.llm.language import fit_languages, with_language
from docsink.llm.license_templates import Template
from docsink.llm.licenses import LicenseScan, scan_licenses
from docsink.llm.mixing import Mix, mix_sources, repeat_copies
from docsink.llm.quality import QualityRules, fit_quality_rules, with_quality
from docsink.llm.roles import RepairCosts
from docsink.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from docsink.llm.toxicity import fit_toxicity, with_toxicity
from docsink.llm.vocabulary import read_vocabulary

__all__ = [
    "Backoff",
    "ChatTemplate",
    "Fingerprinter",
    "LicenseScan",
    "Mix",
    "QualityRules",
    "RepairCosts",
    "SimHash",
    "Template",
    "backoff_scores",
    "decode",
    "drop_near_duplicates",
    "encode",
    "fit_languages",
    "fit_quality_rules",
    "fit_toxicity",
    "format_chats",
    "mix_sources",
    "near_duplicate_groups",
    "read_vocabulary",
    "repeat_copies",
    "scan_licenses",
    "with_fingerprint",
    "with_language",
    "with_quality",
    "with_toxicity",
]
