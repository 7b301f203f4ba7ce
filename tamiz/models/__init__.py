"""Models that are fitted on the training reviews, saved, reloaded and applied to new text."""
