"""A toxicity classifier trained by weak supervision (Ratner et al. 2016, "Data Programming")."""

from shelfwise.llm.toxicity.classifier import ToxicityModel, fit, score

__all__ = ["ToxicityModel", "fit", "score"]
