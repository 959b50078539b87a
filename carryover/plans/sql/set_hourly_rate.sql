SELECT id, 2.5::DOUBLE AS valor FROM base_vrfxtabhora
