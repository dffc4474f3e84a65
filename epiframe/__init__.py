"""Vaccination campaign and health outcome analytics on Apache Spark."""

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.session import build_session
from epiframe.sources.registers import Selection
from epiframe.study import Study

__all__ = ["INFLUENZA", "Campaign", "Selection", "Study", "build_session"]
