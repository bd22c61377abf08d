"""Offer lifecycles, cohorts, spend models and targeting for promotional campaigns, on Spark."""

from offerlens.experiment import Experiment
from offerlens.plans.campaign import Campaign

__all__ = ["Campaign", "Experiment"]
