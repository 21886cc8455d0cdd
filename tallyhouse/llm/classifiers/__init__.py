"""Document classifiers that train on a bounded sample of labelled texts and score texts without truncation."""
