"""Study data: auditing and importing source files, and preparing the training sets."""
