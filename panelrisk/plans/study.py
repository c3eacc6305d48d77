"""Study configuration: keys, years and raw files."""

from __future__ import annotations

from dataclasses import dataclass

from panelrisk.operators.cohorts import AS_OF, PanelKeys
from panelrisk.sources.raw_files import SurveyFile

FILINGS_PANEL = PanelKeys(entity="unitid", year="survey_year", sequence="line_id")
YEARLY_PANEL = PanelKeys(entity="unitid", year="survey_year")
MATRIX_KEYS = ("unitid", AS_OF)
LABEL = "closed_within_horizon"


@dataclass(frozen=True)
class Study:
    """Observation period, training cohorts and label horizon.

    The last training cohort is used for backtesting; the last observed year is used for the
    forward-looking watchlist.
    """

    first_year: int = 2014
    last_year: int = 2024
    training_years: tuple[int, ...] = (2016, 2017, 2018, 2019)
    horizon: int = 5

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.backtest_year + self.horizon > self.last_year:
            raise ValueError(
                f"the {self.backtest_year} cohort cannot be labeled with a horizon of "
                f"{self.horizon} years from data that ends in {self.last_year}"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def backtest_year(self) -> int:
        return max(self.training_years)

    @property
    def cohort_years(self) -> tuple[int, ...]:
        return (*self.training_years, self.last_year)

    @property
    def watchlist_years(self) -> tuple[int, int]:
        return self.backtest_year, self.last_year

    @property
    def files(self) -> list[SurveyFile]:
        """The raw survey files, with their published names and encodings."""
        first, last = self.first_year, self.last_year
        return [
            *(
                SurveyFile(
                    f"{y}/f{(y - 1) % 100:02}{y % 100:02}_f2_rv.csv", "finance", y
                )
                for y in self.years
            ),
            *(SurveyFile(f"{y}/effy{y}.csv", "enrollment", y) for y in self.years),
            SurveyFile(f"{first}/hd{first}.csv", "directory", first, "ISO-8859-1"),
            SurveyFile(f"{last}/hd{last}.csv", "directory", last),
        ]


STUDY = Study()
