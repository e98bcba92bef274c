"""The catalogue of conditions and emergency-department measures."""

from dataclasses import dataclass
from enum import Enum, auto

# Condition names exactly as they appear in the source data.
EMERGENCY = "Emergency Department"
SEPSIS = "Sepsis Care"
ELECTRONIC = "Electronic Clinical Quality Measure"
MODELLED_CONDITIONS = (EMERGENCY, SEPSIS, ELECTRONIC)

# Case-sensitive placeholders for a missing score in the source data.
MISSING_SCORE_MARKERS = ("Not Available", "N/A")

# Source volume labels, in ascending order of department size.
VOLUME_LABELS = ("low", "medium", "high", "very high")

# Placeholder for a missing county or telephone number.
UNKNOWN = "UNKNOWN"


class ScoreKind(Enum):
    """The type of value that a measure stores in the shared score column."""

    MINUTES = auto()
    NUMBER = auto()
    LABEL = auto()


@dataclass(frozen=True)
class Measure:
    """A measure's id in the source, its column in the hospital mart and its category."""

    id: str
    column: str
    kind: ScoreKind
    category: str

    @property
    def period_column(self) -> str:
        """The name of the column holding the reporting period of the measure's pivoted value."""
        return f"{self.column}_period"


VOLUME = Measure("EDV", "ed_volume", ScoreKind.LABEL, "Volume")
OVERALL_TIME = Measure(
    "OP_18a", "all_patient_minutes", ScoreKind.MINUTES, "Time-Based (Minutes)"
)
ED_TIME = Measure("OP_18b", "ed_minutes", ScoreKind.MINUTES, "Time-Based (Minutes)")
PSYCH_TIME = Measure(
    "OP_18c", "psych_minutes", ScoreKind.MINUTES, "Time-Based (Minutes)"
)
TRANSFER_TIME = Measure(
    "OP_18d", "transfer_minutes", ScoreKind.MINUTES, "Time-Based (Minutes)"
)
LEFT_WITHOUT_BEING_SEEN = Measure("OP_22", "left_unseen_pct", ScoreKind.NUMBER, "Rate")
HEAD_CT = Measure("OP_23", "head_ct_score", ScoreKind.NUMBER, "Process Compliance")

ED_MEASURES = (
    VOLUME,
    OVERALL_TIME,
    ED_TIME,
    PSYCH_TIME,
    TRANSFER_TIME,
    LEFT_WITHOUT_BEING_SEEN,
    HEAD_CT,
)
TIME_MEASURES = tuple(
    measure for measure in ED_MEASURES if measure.kind is ScoreKind.MINUTES
)
NUMERIC_MEASURES = tuple(
    measure for measure in ED_MEASURES if measure.kind is not ScoreKind.LABEL
)
DELAY_MEASURES = (ED_TIME, PSYCH_TIME, TRANSFER_TIME, LEFT_WITHOUT_BEING_SEEN)
PROFILE_MEASURES = (ED_TIME, PSYCH_TIME, TRANSFER_TIME)
