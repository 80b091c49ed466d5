"""Run individual pipeline steps in isolation on full extracts to preview a rule's effect before changing it."""
