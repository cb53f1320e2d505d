"""Field definitions and table schemas for the case report forms of the linked studies.

A table has one struct column per form type, and each row populates one of them. Fields ending in
``daten`` hold a month as text, and fields ending in ``oth`` hold free text. Fields are strings
unless declared as ``name:type``.
"""

from __future__ import annotations


def _double_fields(names: str) -> str:
    return " ".join(f"{name}:double" for name in names.split())


def _with_month_fields(fields: str) -> str:
    """Add the corresponding ``<name>daten`` month field after each field."""
    return " ".join(
        f"{field} {field.partition(':')[0]}daten" for field in fields.split()
    )


_VITALS_FIELDS = f"assessdaten {_double_fields('systobp diastbp pulse temperature weight height bsa')} whostatus"
_BLOOD_FIELDS = f"fbcdaten {_double_fields('hb plts wbc ancneuphil alclympcyt')}"
_CHEMISTRY_FIELDS = f"""uedaten {_double_fields("sodium potassium calcium urea urate creat creatcle")}
    lftdaten {_double_fields("bili alkphos alt totprot albu")}"""
_STATUS_FIELDS = "alive alivedaten progress"
_SCAN_FIELDS = f"""ctscan ctdaten ctpleeff ctpereff ctextra thonodinv abdnodinv pelnodinv physlymassess
    lymassessdaten {_double_fields("cernodsize supnodsize axinodsize ingnodsize")}"""
_ORGAN_FIELDS = "livassess livassessdaten livassesscm:double splenect splenectcm:double"
_PROTEIN_FIELDS = f"ppdaten pptype {_double_fields('ppconc siga sigg sigm')}"
_RESPONSE_FIELDS = "mrdassess mrdsign mrdpct:double iwcll"

_ON_TREATMENT_FIELDS = f"{_VITALS_FIELDS} gcsf {_BLOOD_FIELDS} {_CHEMISTRY_FIELDS}"
_POST_TREATMENT_FIELDS = f"{_STATUS_FIELDS} {_VITALS_FIELDS} gcsf {_SCAN_FIELDS} {_ORGAN_FIELDS} {_BLOOD_FIELDS} {_RESPONSE_FIELDS}"
_HALF_YEARLY_FIELDS = f"{_POST_TREATMENT_FIELDS} mrdhmds othtx"
_OTHER_TREATMENT_FIELDS = (
    "othtxname othtxnameoth othtxsdaten othtxstop othtxedaten othtxreas othtxreasoth"
)

_FORM_FIELD_SPECS = {
    "form_history": {
        "medhist": f"""diagoth medcondoth {_SCAN_FIELDS} {_ORGAN_FIELDS} {_VITALS_FIELDS} {_BLOOD_FIELDS} {_CHEMISTRY_FIELDS}
            {_PROTEIN_FIELDS} chestxrayint ecgint bsym enem
            {_with_month_fields("chestxray ecg binetstage dct hepb hepc hiv")}
            {_with_month_fields(_double_fields("ldh b2m glucose retcount"))}""",
        "onmedcon": """medcondname medcondnameoth medcondsdaten medcondtrt medcondtrtoth
            mctrtsdaten mctrtstopoth mctrtedaten""",
    },
    "form_treatment": {
        "treat": """chemog chemotype chemocycrec:bigint chemocycran:bigint chemonotg chemonotgoth
            chemocycddaten chemocycsdaten chemocycedaten chemomod othtx pcp pcpname pcpnameoth
            pcpnotg pcpnotgoth chemocont chemoedaten chemoereas chemoereasoth""",
        "doserec": "chemorecname chemodoserec:double",
        "dosemod": """chemoname chemoomit chemoredu chemodosered:double chemodel chemostopearly
            chemoaltroute chemoroute chemorouteoth chemomodreas chemomodreasoth""",
    },
    "form_assessment": {
        "end3cycle": f"{_ON_TREATMENT_FIELDS} mrdassess",
        "endtrt": f"{_ON_TREATMENT_FIELDS} {_with_month_fields('dct retcount:double')}",
        "m3posttrt": f"{_POST_TREATMENT_FIELDS} mrdsignpb compdaten",
        "m12postran": f"{_HALF_YEARLY_FIELDS} {_PROTEIN_FIELDS}",
        "m18postran": f"{_HALF_YEARLY_FIELDS.replace('livassessdaten', 'livassessoth')} nosampleoth",
        "m24postran": f"{_HALF_YEARLY_FIELDS} {_PROTEIN_FIELDS} seccan",
    },
    "form_followup": {
        "anfup": f"{_STATUS_FIELDS} othtx seccan",
        "progress": "pprogdaten txstop txstopdaten othtx",
        **dict.fromkeys(
            ("othtx12m", "othtx18m", "othtxafu", "othtxdeath", "othtxprogp"),
            f"{_OTHER_TREATMENT_FIELDS} othtxresp intrial trialcodeoth trialnameoth",
        ),
        "othtx24m": "othtxsdate:timestamp_ntz othtxstop othtxresp othtxreas",
        "othtxdet": f"{_OTHER_TREATMENT_FIELDS} othtxprevrep",
        **dict.fromkeys(
            ("seccan24m", "seccanafu", "seccandeath"),
            "seccdiagdaten secctype secctypeoth",
        ),
    },
}

STAFF_NAME_FIELD = "compby"

# Maps table -> form -> field -> data type.
CASE_REPORTS = {
    table: {
        form: dict(
            f"{field}:string".split(":")[:2]
            for field in (*fields.split(), STAFF_NAME_FIELD)
        )
        for form, fields in forms.items()
    }
    for table, forms in _FORM_FIELD_SPECS.items()
}
FREE_TEXT_FIELDS = sorted(
    {
        field
        for forms in CASE_REPORTS.values()
        for fields in forms.values()
        for field in fields
        if field.endswith("oth")
    }
)


def build_table_schema(table_name: str) -> str:
    structs = (
        f"{form} struct<{', '.join(map(' '.join, fields.items()))}>"
        for form, fields in CASE_REPORTS[table_name].items()
    )
    return ", ".join(["patno bigint", "trial string", *structs])
