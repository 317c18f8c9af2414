SELECT term, weight FROM ridge_weights WHERE model = 0
