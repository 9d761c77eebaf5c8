"""Fitted vocabularies and classifiers, and the code to train, save and apply them."""
