"""Toxicity scoring with weak supervision.

Labeling functions based on lexicons and regex patterns vote on every document. A generative label
model estimates their accuracies and correlations from the votes and assigns each document a
probabilistic label. A linear classifier is then trained on those labels (Ratner et al., "Data
programming", 2016).
"""
