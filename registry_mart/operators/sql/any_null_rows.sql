SELECT * FROM registrations WHERE (state <> '' AND model_year <> '' AND make <> '' AND model <> '') IS NOT TRUE
