"""Code values shared by the hospital systems, the ledger and the insurer's exchange."""

from dataclasses import dataclass

# Visit types (mdtrt_type).
OUTPATIENT = "1"
INPATIENT = "2"

# Values for all flag columns, such as rhred_flag (reversal) and self_funded_flag.
NO = "0"
YES = "1"

# Ledger states (upload_stas), in bill lifecycle order. NEW is never persisted.
NEW = "0"
STAGING = "1"
STAGED = "2"
PUBLISHING = "3"
PUBLISHED = "4"
AWAITING_PUBLISH = (STAGED, PUBLISHING)
FULLY_STAGED = (STAGED, PUBLISHING, PUBLISHED)

# Hospital source system codes.
SETTLED = 2  # a settlement's ybjszt
NEVER_REVERSED = 0  # a settlement's jlzt
VISIT_WITHDRAWN = 2  # an insurer visit's ybdjzt
DISCHARGE_DIAGNOSIS = 2  # a diagnosis's zdlb
MAIN_DIAGNOSIS = "0"  # a diagnosis's zdlx
SURGERY_DONE = 2  # a surgery's jlzt
SURGEON = "1"  # a team member's rylb
ANAESTHETIST = "8"  # a team member's rylb
MALE = "男"  # a patient's sex


@dataclass(frozen=True)
class SettlementCodes:
    """Hospital-specific codes for self-funded settlements (``ybdm``) and reversals (``jlzt``) in each system."""

    outpatient_self_funded: str = "001"
    outpatient_reversal: int = 2
    inpatient_self_funded: str = "101"
    inpatient_reversal: int = 1


DEFAULT_SETTLEMENT_CODES = SettlementCodes()
