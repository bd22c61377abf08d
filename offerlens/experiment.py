"""Configuration for a promotional experiment."""

from dataclasses import dataclass
from datetime import date

SEED = 42


@dataclass(frozen=True)
class Experiment:
    """Settings for cohort selection and labelling. Times are in days.

    Attributes:
        horizon: Last day of the experiment, which starts on day 0.
        quiet_gap: Washout period required between an offer's end and the view of the next offer
            for its effect to be measurable.
        control_cutoff: Accounts with no offer exposure before this time form the control group.
        spend_window: Length of the period after an offer in which spend is measured.
        train_percent: Percentage of accounts assigned to the training split.
        unknown_age: Sentinel value for a missing age in the profile export.
        as_of: Reference date for computing account age.
    """

    horizon: int = 29
    quiet_gap: float = 4.0
    control_cutoff: float = 5.0
    spend_window: float = 4.0
    train_percent: int = 70
    unknown_age: int = 118
    as_of: date = date(2019, 1, 1)

    def __post_init__(self) -> None:
        if self.horizon < 0 or self.spend_window < 0:
            raise ValueError("horizon and spend_window cannot be negative")
        if not 0 <= self.train_percent <= 100:
            raise ValueError("train_percent must lie between 0 and 100")
